SELECT maximum_days_to_borrow AS period_text, count(*) AS row_count,
       CASE WHEN unit_days IS NULL THEN 'other_unit'
            WHEN max_borrow_days IS NULL THEN 'unreadable'
            ELSE 'ok' END AS status,
       max_borrow_days
FROM loan_rows
WHERE maximum_days_to_borrow IS NOT NULL
GROUP BY ALL
