WITH titles AS (
    SELECT title, row_number() OVER (ORDER BY title) AS title_key
    FROM (SELECT DISTINCT title FROM loans WHERE title IS NOT NULL)
),
borrowers AS (
    SELECT customer_pk, row_number() OVER (ORDER BY customer_pk) AS customer_key
    FROM (SELECT customer_pk FROM customers UNION SELECT book_customer_fk FROM loans)
    WHERE customer_pk IS NOT NULL
)
SELECT book_pk, coalesce(title_key, 0) AS title_key, coalesce(customer_key, 0) AS customer_key,
       coalesce(strftime(book_checkout_date, '%Y%m%d')::BIGINT, 0) AS checkout_key,
       coalesce(strftime(book_returned_date, '%Y%m%d')::BIGINT, 0) AS returned_key,
       borrow_duration, returned_overdue, returned_before_checkout, title, customer_pk,
       coalesce(customer_name, 'Unknown Customer') AS customer_name
FROM loans
LEFT JOIN titles USING (title)
LEFT JOIN borrowers ON customer_pk = book_customer_fk
LEFT JOIN first_names USING (customer_pk)
