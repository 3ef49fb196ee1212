SELECT book_pk, book_name, book_checkout_date, book_returned_date, maximum_days_to_borrow,
       book_customer_fk,
       count(*) OVER (PARTITION BY book_pk) AS key_rows
FROM loans
QUALIFY row_number() OVER (
    PARTITION BY book_pk
    ORDER BY book_returned_date DESC NULLS LAST, book_checkout_date DESC NULLS LAST,
             book_customer_fk NULLS LAST, book_name NULLS LAST, maximum_days_to_borrow NULLS LAST) = 1
