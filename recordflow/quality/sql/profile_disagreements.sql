SELECT CASE WHEN book_pk IS NULL THEN 'dropped'
            WHEN borrow_duration IS NULL THEN 'undated'
            WHEN borrow_duration < 0 THEN 'reversed'
            WHEN borrow_duration > max_borrow_days THEN 'overdue'
            ELSE 'on_time' END AS keyed_verdict,
       CASE WHEN NOT is_strict THEN 'dropped'
            WHEN strict_checkout_date IS NULL OR book_returned_date IS NULL THEN 'undated'
            WHEN book_returned_date < strict_checkout_date THEN 'reversed'
            WHEN book_returned_date - strict_checkout_date > 14 THEN 'overdue'
            ELSE 'on_time' END AS strict_verdict,
       count(*) AS row_count
FROM loan_rows
GROUP BY ALL
