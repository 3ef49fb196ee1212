SELECT DISTINCT book_pk,
       min(book_pk) OVER (PARTITION BY book_customer_fk, title, book_checkout_date, book_returned_date)
           AS original_pk,
       book_customer_fk, title, book_checkout_date, book_returned_date
FROM loans
WHERE book_customer_fk IS NOT NULL AND title IS NOT NULL AND book_checkout_date IS NOT NULL
QUALIFY book_pk <> original_pk
