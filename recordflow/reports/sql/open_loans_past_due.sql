SELECT book_pk, book_name, book_checkout_date, book_customer_fk,
       coalesce(customer_name, 'Unknown Customer') AS customer_name,
       DATE '2024-12-31' - book_checkout_date - max_borrow_days AS days_late
FROM loans
ANTI JOIN (FROM loans WHERE returned_text IS NOT NULL) USING (book_pk, book_checkout_date)
LEFT JOIN first_names ON book_customer_fk = customer_pk
WHERE returned_text IS NULL AND days_late > 0
