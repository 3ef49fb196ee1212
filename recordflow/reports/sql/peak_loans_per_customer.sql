WITH held AS (
    SELECT book_customer_fk, book_checkout_date AS taken, book_returned_date AS back, count(*) AS n
    FROM loans
    WHERE borrow_duration > 0 OR (book_checkout_date IS NOT NULL AND returned_text IS NULL)
    GROUP BY ALL
)
SELECT book_customer_fk, sum(n)::BIGINT AS peak_loans, today AS peak_date
FROM (SELECT DISTINCT book_customer_fk, taken AS today FROM held) JOIN held USING (book_customer_fk)
WHERE taken <= today AND (back IS NULL OR today < back)
GROUP BY book_customer_fk, today
QUALIFY row_number() OVER (PARTITION BY book_customer_fk ORDER BY peak_loans DESC, today) = 1
