WITH borrowed AS (
    SELECT book_customer_fk, title, count(*) OVER (PARTITION BY title) AS readers,
           count(DISTINCT book_customer_fk) OVER () AS everyone
    FROM (SELECT DISTINCT book_customer_fk, title FROM loans)
    WHERE book_customer_fk IS NOT NULL AND title IS NOT NULL
    QUALIFY readers >= 5
)
SELECT a.title AS title_a, b.title AS title_b, count(*) AS both_count, a.readers AS a_count,
       b.readers AS b_count, both_count * a.everyone / (a.readers * b.readers) AS lift
FROM borrowed AS a JOIN borrowed AS b ON a.book_customer_fk = b.book_customer_fk AND a.title < b.title
GROUP BY a.title, b.title, a.readers, b.readers, a.everyone
HAVING both_count >= 5 AND both_count * 1000 >= a.everyone
