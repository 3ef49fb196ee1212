WITH cells AS (
    SELECT received_at::DATE AS delivery_date,
           unnest(['id', 'books', 'book_checkout', 'book_returned', 'days_allowed_to_borrow',
                   'customer_id']) AS column_name,
           unnest([book_pk IS NULL, book_name IS NULL, book_checkout_date IS NULL,
                   returned_text IS NOT NULL AND book_returned_date IS NULL,
                   max_borrow_days IS NULL, book_customer_fk IS NULL]) AS is_bad
    FROM delivered_rows
),
daily AS (
    SELECT delivery_date, column_name, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_count
    FROM cells GROUP BY ALL
)
SELECT today.*, coalesce(sum(earlier.row_count), 0)::BIGINT AS baseline_rows,
       coalesce(sum(earlier.bad_count), 0)::BIGINT AS baseline_bad,
       today.bad_count >= 5 AND today.bad_count * baseline_rows > 2 * baseline_bad * today.row_count
           AS alert
FROM daily AS today
LEFT JOIN daily AS earlier
    ON earlier.column_name = today.column_name
   AND today.delivery_date - earlier.delivery_date BETWEEN 1 AND 14
GROUP BY today.delivery_date, today.column_name, today.row_count, today.bad_count
