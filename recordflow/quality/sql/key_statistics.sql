SELECT 'loans_raw' AS table_name, 6::BIGINT AS column_count, count(*) AS loaded_rows,
       count(*) - count(book_pk) AS filtered_rows,
       count(book_pk) - count(DISTINCT book_pk) AS surplus_rows,
       surplus_rows > 0 AS has_duplicate_keys
FROM loan_rows
UNION ALL
SELECT 'customers_raw', 2, count(*), count(*) - count(customer_pk),
       count(customer_pk) - count(DISTINCT customer_pk) AS surplus_rows, surplus_rows > 0
FROM customer_rows
