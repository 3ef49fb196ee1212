SELECT row_number() OVER (
           ORDER BY id, books, book_checkout NULLS LAST, book_returned NULLS LAST, customer_id,
                    customer_name) AS row_no,
       *
FROM strict_records
QUALIFY row_no <= 10
