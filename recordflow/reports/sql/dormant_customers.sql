SELECT customer_pk, customer_name, count(book_pk) AS loan_count,
       max(book_checkout_date) FILTER (year(book_checkout_date) < 2024) AS last_checkout_date
FROM first_names LEFT JOIN loans ON book_customer_fk = customer_pk
GROUP BY customer_pk, customer_name
HAVING count(*) FILTER (year(book_checkout_date) = 2024) = 0
