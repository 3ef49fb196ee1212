SELECT id_text AS id, book_name AS books, checkout_text AS book_checkout,
       returned_text AS book_returned, maximum_days_to_borrow AS days_allowed_to_borrow,
       customer_text AS customer_id
FROM loan_rows
