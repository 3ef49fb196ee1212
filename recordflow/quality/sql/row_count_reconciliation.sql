WITH loaded AS (
    SELECT checkout_month, count(*) AS loaded_rows, count(*) - count(book_pk) AS filtered_rows
    FROM loan_rows GROUP BY ALL
)
SELECT checkout_month, loaded_rows, filtered_rows,
       count(book_pk) - count(book_customer_fk) AS no_customer_rows,
       count(book_customer_fk) - count(customer_pk) AS unknown_customer_rows,
       count(book_pk) - (loaded_rows - filtered_rows) AS multiplied_rows,
       count(book_pk) AS detail_rows,
       count(customer_pk) - count(customer_name) AS nameless_rows,
       count(customer_name) AS summarised_rows
FROM loaded LEFT JOIN detail USING (checkout_month)
GROUP BY checkout_month, loaded_rows, filtered_rows
