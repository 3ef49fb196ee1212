WITH completed AS (
    SELECT book_customer_fk, title, book_pk, book_checkout_date AS taken, book_returned_date AS back
    FROM loans WHERE borrow_duration >= 0
),
openings AS (
    SELECT DISTINCT book_customer_fk, title, taken AS start_date
    FROM completed AS loan
    WHERE NOT EXISTS (
        FROM completed AS earlier
        WHERE earlier.book_customer_fk = loan.book_customer_fk AND earlier.title = loan.title
          AND earlier.taken < loan.taken AND earlier.back >= loan.taken)
)
SELECT loan.book_customer_fk, loan.title, start_date, max(back) AS end_date,
       end_date - start_date AS days_held, count(DISTINCT book_pk) AS loan_count
FROM completed AS loan
ASOF JOIN openings
    ON loan.book_customer_fk = openings.book_customer_fk AND loan.title = openings.title
   AND taken >= start_date
GROUP BY loan.book_customer_fk, loan.title, start_date
HAVING count(DISTINCT taken) > 1
