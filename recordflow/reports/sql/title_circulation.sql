SELECT title, first(book_name ORDER BY uses DESC, book_name) AS usual_spelling,
       count(*) AS loan_count, count(DISTINCT book_customer_fk) AS borrower_count,
       count(*) FILTER (returned_overdue) AS overdue_count,
       min(book_checkout_date) AS first_checkout_date, max(book_returned_date) AS last_return_date
FROM (SELECT *, count(*) OVER (PARTITION BY book_name) AS uses FROM loans WHERE title IS NOT NULL)
GROUP BY title
