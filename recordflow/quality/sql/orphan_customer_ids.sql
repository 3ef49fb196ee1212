SELECT book_customer_fk, count(*) AS loan_count, min(book_checkout_date) AS first_checkout_date,
       max(book_checkout_date) AS last_checkout_date,
       book_customer_fk IN (SELECT customer_pk FROM delivered_customers) AS delivered_later
FROM loans ANTI JOIN customers ON book_customer_fk = customer_pk
WHERE book_customer_fk IS NOT NULL
GROUP BY book_customer_fk
