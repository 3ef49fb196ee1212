WITH dated AS (
    SELECT book_customer_fk, book_checkout_date,
           date_trunc('month', min(book_checkout_date) OVER (PARTITION BY book_customer_fk))::DATE
               AS cohort
    FROM loans WHERE book_customer_fk IS NOT NULL AND book_checkout_date IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT book_customer_fk) AS cohort_size FROM dated GROUP BY ALL)
SELECT left(cohort::VARCHAR, 7) AS cohort_month,
       date_diff('month', cohort, book_checkout_date) AS months_since,
       count(DISTINCT book_customer_fk) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
