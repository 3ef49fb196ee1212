SELECT 'loans_raw' AS table_name, book_pk AS key_value, count(*) AS row_count,
       count(DISTINCT [book_name, checkout_text, returned_text, maximum_days_to_borrow, customer_text])
           AS version_count,
       concat_ws(',',
           CASE WHEN count(DISTINCT [book_name]) > 1 THEN 'books' END,
           CASE WHEN count(DISTINCT [checkout_text]) > 1 THEN 'book_checkout' END,
           CASE WHEN count(DISTINCT [returned_text]) > 1 THEN 'book_returned' END,
           CASE WHEN count(DISTINCT [maximum_days_to_borrow]) > 1 THEN 'days_allowed_to_borrow' END,
           CASE WHEN count(DISTINCT [customer_text]) > 1 THEN 'customer_id' END) AS conflict_columns
FROM loans GROUP BY book_pk HAVING count(*) > 1
UNION ALL
SELECT 'customers_raw', customer_pk, count(*), count(DISTINCT [customer_name]) AS versions,
       CASE WHEN versions > 1 THEN 'customer_name' ELSE '' END
FROM customers GROUP BY customer_pk HAVING count(*) > 1
