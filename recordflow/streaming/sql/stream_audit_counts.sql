SELECT date_trunc('hour', exported_at) AS hour_start, count(*) AS loaded_rows,
       count(*) - count(book_pk) AS filtered_rows,
       coalesce(sum(quotes) FILTER (book_pk IS NOT NULL), 0)::BIGINT AS quotes_removed,
       count(book_pk) FILTER (borrow_duration < 0) AS reversed_rows,
       count(book_pk) FILTER (returned_overdue) AS overdue_rows
FROM delivered_rows
WHERE received_at <= exported_at + INTERVAL 48 HOUR
GROUP BY hour_start
