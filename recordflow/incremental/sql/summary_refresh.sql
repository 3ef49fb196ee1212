SELECT customer_pk, customer_name, count(*) AS total_books_borrowed,
       min(book_checkout_date) AS first_checkout_date, max(book_returned_date) AS last_return_date
FROM current_loans JOIN customers ON book_customer_fk = customer_pk
WHERE customer_name IS NOT NULL
GROUP BY ALL
