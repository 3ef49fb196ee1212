SELECT checkout_period, count(*) AS loan_count, count(DISTINCT book_customer_fk) AS borrower_count,
       count(DISTINCT title) AS title_count, count(*) FILTER (returned_overdue) AS overdue_count,
       count(*) FILTER (borrow_duration < 0) AS reversed_count,
       avg(borrow_duration) FILTER (borrow_duration >= 0) AS mean_duration
FROM (
    SELECT *, unnest([checkout_month, left(book_checkout_date::VARCHAR, 4), 'all']) AS checkout_period
    FROM loans
)
WHERE checkout_period IS NOT NULL
GROUP BY ALL
