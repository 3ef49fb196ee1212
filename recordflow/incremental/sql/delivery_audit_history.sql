WITH daily AS (
    SELECT received_at::DATE AS delivery_date,
           [count(*), count(*) - count(book_pk), count(book_pk) - count(DISTINCT book_pk),
            coalesce(sum(quotes) FILTER (book_pk IS NOT NULL), 0)::BIGINT,
            count(book_pk) FILTER (borrow_duration < 0)] AS figures
    FROM delivered_rows GROUP BY delivery_date
)
SELECT delivery_date, unnest(range(1, 6)) AS step,
       unnest(['load_and_clean_csv', 'load_and_clean_csv', 'load_and_clean_csv',
               'remove_quotes_from_field', 'flag_returned_before_checkout']) AS function_name,
       unnest(['loans.csv loaded rows', 'loans.csv filtered rows',
               'loans.csv rows with pk violation', 'column book_checkout bad data cleaned',
               'returned_before_checkout flagged as returned before checkout']) AS action,
       unnest(figures) AS records_effected
FROM daily
