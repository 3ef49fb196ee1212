WITH spans AS (
    SELECT book_checkout_date AS taken, book_returned_date AS back, max_borrow_days, count(*) AS n
    FROM loans
    WHERE borrow_duration >= 0 OR (book_checkout_date IS NOT NULL AND returned_text IS NULL)
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS today
)
SELECT today AS calendar_date,
       coalesce(sum(n) FILTER (taken = today), 0)::BIGINT AS checkout_count,
       coalesce(sum(n) FILTER (back = today), 0)::BIGINT AS return_count,
       coalesce(sum(n) FILTER (back IS DISTINCT FROM today), 0)::BIGINT AS on_loan,
       coalesce(sum(n) FILTER (back IS DISTINCT FROM today AND today - taken > max_borrow_days), 0)
           ::BIGINT AS past_due
FROM calendar LEFT JOIN spans ON taken <= today AND today <= coalesce(back, DATE '9999-12-31')
GROUP BY today
