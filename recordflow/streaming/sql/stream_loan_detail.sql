SELECT row_id, book_pk, book_name, book_checkout_date, book_returned_date, maximum_days_to_borrow,
       max_borrow_days, borrow_duration, returned_overdue, returned_before_checkout,
       customer_pk, customer_name
FROM delivered_loans LEFT JOIN customers ON book_customer_fk = customer_pk
