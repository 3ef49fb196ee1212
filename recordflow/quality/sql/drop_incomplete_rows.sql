SELECT id, book_name AS books, book_checkout, returned_text AS book_returned,
       maximum_days_to_borrow AS days_allowed_to_borrow, customer_id
FROM loan_rows
WHERE id_text IS NOT NULL AND checkout_text IS NOT NULL AND customer_text IS NOT NULL
