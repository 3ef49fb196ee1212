SELECT book_customer_fk, coalesce(min(customer_name), 'Unknown Customer') AS customer_name,
       count(*) AS loan_count, count(*) FILTER (returned_overdue) AS overdue_count,
       (sum(borrow_duration - max_borrow_days) FILTER (returned_overdue))::BIGINT AS days_overdue,
       max(borrow_duration - max_borrow_days) AS worst_days,
       rank() OVER (ORDER BY days_overdue DESC) AS overdue_rank
FROM loans LEFT JOIN first_names ON book_customer_fk = customer_pk
WHERE book_customer_fk IS NOT NULL
GROUP BY book_customer_fk
HAVING overdue_count > 0
