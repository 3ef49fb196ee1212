SELECT book_pk, book_checkout_date,
       quantile_disc(book_checkout_date, 0.5) OVER (
           ORDER BY book_pk, book_checkout_date ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
           AS typical_date,
       book_checkout_date - typical_date AS days_off
FROM (SELECT DISTINCT book_pk, book_checkout_date FROM loans WHERE book_checkout_date IS NOT NULL)
QUALIFY abs(days_off) > 120
