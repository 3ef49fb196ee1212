WITH RECURSIVE survivors AS (
    SELECT book_pk, title, book_checkout_date AS c, book_returned_date AS r, book_customer_fk,
           max_borrow_days, count(*) OVER (PARTITION BY book_pk) AS key_rows
    FROM loans
    QUALIFY row_number() OVER (
        PARTITION BY book_pk
        ORDER BY r DESC NULLS LAST, c DESC NULLS LAST, book_customer_fk NULLS LAST,
                 book_name NULLS LAST, maximum_days_to_borrow NULLS LAST) = 1
),
repaired AS (
    SELECT *, [
        attempt FOR attempt IN [
            {repair: 'swap_checkout', s: try(make_date(year(c), day(c), month(c))), e: r},
            {repair: 'swap_return', s: c, e: try(make_date(year(r), day(r), month(r)))},
            {repair: 'checkout_year', s: try(make_date(year(r), month(c), day(c))), e: r},
            {repair: 'return_year', s: c, e: try(make_date(year(c), month(r), day(r)))}]
        IF r < c AND attempt.e - attempt.s BETWEEN 0 AND 60 AND attempt.e <= DATE '2024-12-31'
    ][1] AS best
    FROM survivors
),
titles AS (SELECT title, count(*) AS loan_count FROM survivors WHERE title IS NOT NULL GROUP BY ALL),
shortened AS (
    SELECT title, place, left(title, place - 1) || substr(title, place + 1) AS rest
    FROM (SELECT title, unnest(generate_series(1, length(title))) AS place FROM titles)
    WHERE length(title) >= 8
),
links AS (
    SELECT one.title AS a, other.title AS b
    FROM shortened AS one JOIN shortened AS other USING (place, rest)
    UNION
    SELECT unnest([shortened.title, rest]), unnest([rest, shortened.title])
    FROM shortened JOIN titles ON titles.title = rest WHERE length(rest) >= 8
),
reachable AS (
    SELECT title, title AS member FROM titles
    UNION
    SELECT title, b FROM reachable JOIN links ON member = a
),
canonical AS (
    SELECT reachable.title, first(member ORDER BY loan_count DESC, member) AS canonical_title
    FROM reachable JOIN titles ON titles.title = member
    GROUP BY reachable.title
),
corrected AS (
    SELECT book_pk, canonical_title AS title, coalesce(best.s, c) AS book_checkout_date,
           coalesce(best.e, r) AS book_returned_date, book_customer_fk,
           CASE WHEN r < c THEN coalesce(best.repair, 'none') END AS repair,
           coalesce(book_returned_date - book_checkout_date > max_borrow_days, false)
               AS returned_overdue,
           key_rows
    FROM repaired LEFT JOIN canonical USING (title)
)
SELECT * EXCLUDE (key_rows), (sum(key_rows) OVER one_loan)::BIGINT AS source_rows
FROM corrected
WINDOW one_loan AS (
    PARTITION BY book_customer_fk, title, book_checkout_date, book_returned_date,
        CASE WHEN book_customer_fk IS NULL OR title IS NULL OR book_checkout_date IS NULL
             THEN book_pk END)
QUALIFY book_pk = min(book_pk) OVER one_loan
