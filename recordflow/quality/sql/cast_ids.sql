SELECT column_name, raw_text, count(*) AS row_count, exact_id, truncated_id
FROM (
    SELECT 'loans_raw.id', id, book_pk, truncated_id FROM loan_rows
    UNION ALL
    SELECT 'loans_raw.customer_id', customer_id, book_customer_fk, truncated_customer FROM loan_rows
    UNION ALL
    SELECT 'customers_raw.customer_id', customer_id, customer_pk, truncated_customer FROM customer_rows
) AS ids(column_name, raw_text, exact_id, truncated_id), tokens
WHERE raw_text NOT IN missing AND raw_text IS DISTINCT FROM exact_id::VARCHAR
GROUP BY ALL
