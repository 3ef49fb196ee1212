SELECT book_pk, count(*) OVER (PARTITION BY book_pk) AS key_rows, book_name AS books,
       checkout_text AS book_checkout, returned_text AS book_returned,
       maximum_days_to_borrow AS days_allowed_to_borrow, customer_text AS customer_id
FROM loans
QUALIFY key_rows > 1
