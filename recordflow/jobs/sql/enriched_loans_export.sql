SELECT book_pk, book_name, book_checkout_date, book_returned_date, maximum_days_to_borrow,
       book_customer_fk,
       max_borrow_days, borrow_duration, returned_overdue, returned_before_checkout
FROM loans
