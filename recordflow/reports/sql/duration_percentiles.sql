WITH sorted AS (
    SELECT max_borrow_days, count(*) AS n, list(borrow_duration ORDER BY borrow_duration) AS days,
           avg(returned_overdue::INT) AS overdue_share
    FROM loans WHERE max_borrow_days IS NOT NULL AND borrow_duration >= 0 GROUP BY max_borrow_days
)
SELECT max_borrow_days, n AS loan_count, days[(50 * n + 99) // 100] AS p50_days,
       days[(90 * n + 99) // 100] AS p90_days, days[(99 * n + 99) // 100] AS p99_days,
       days[n] AS max_days, overdue_share
FROM sorted
