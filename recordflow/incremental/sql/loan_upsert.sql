SELECT book_pk, book_name, book_checkout_date, book_returned_date, maximum_days_to_borrow,
       book_customer_fk, row_id
FROM current_loans
