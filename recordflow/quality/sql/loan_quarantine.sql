SELECT id, books, book_checkout, book_returned, days_allowed_to_borrow, customer_id,
       CASE WHEN coalesce(id_text, book_name, checkout_text, returned_text, maximum_days_to_borrow,
                          customer_text) IS NULL THEN 'empty_row'
       ELSE concat_ws(',',
           CASE WHEN book_pk IS NULL THEN 'bad_id' END,
           CASE WHEN count(book_pk) OVER (PARTITION BY book_pk) > 1 THEN 'repeated_id' END,
           CASE WHEN book_name IS NULL THEN 'no_title' END,
           CASE WHEN book_checkout_date IS NULL THEN 'bad_checkout' END,
           CASE WHEN returned_text IS NOT NULL AND book_returned_date IS NULL THEN 'bad_return' END,
           CASE WHEN borrow_duration < 0 THEN 'reversed' END,
           CASE WHEN max_borrow_days IS NULL THEN 'bad_period' END,
           CASE WHEN book_customer_fk IS NULL THEN 'bad_customer'
                WHEN customer_pk IS NULL THEN 'unknown_customer' END)
       END AS reasons
FROM loan_rows LEFT JOIN first_names ON book_customer_fk = customer_pk
QUALIFY reasons <> ''
