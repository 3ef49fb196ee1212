WITH stored AS (
    SELECT unnest([1, 2, 3]) AS step, book_pk, book_returned_date FROM loans
    UNION ALL
    SELECT unnest([2, 3, 4]), book_pk, book_returned_date FROM delivered_loans
)
SELECT step::BIGINT AS step, save_mode, step <> 3 AS saved, count(book_pk) AS row_count,
       count(DISTINCT book_pk) AS distinct_loans, max(book_returned_date) AS last_return_date
FROM (VALUES (1, 'fail'), (2, 'append'), (3, 'fail'), (4, 'replace')) AS saves(step, save_mode)
LEFT JOIN stored USING (step)
GROUP BY ALL
