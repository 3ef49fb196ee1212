WITH reversed AS (
    SELECT book_pk, book_checkout_date AS c, book_returned_date AS r FROM loans WHERE borrow_duration < 0
),
proposed AS (
    SELECT *, [
        attempt FOR attempt IN [
            {repair: 'swap_checkout', s: try(make_date(year(c), day(c), month(c))), e: r},
            {repair: 'swap_return', s: c, e: try(make_date(year(r), day(r), month(r)))},
            {repair: 'checkout_year', s: try(make_date(year(r), month(c), day(c))), e: r},
            {repair: 'return_year', s: c, e: try(make_date(year(c), month(r), day(r)))}]
        IF attempt.e - attempt.s BETWEEN 0 AND 60 AND attempt.e <= DATE '2024-12-31'][1] AS best
    FROM reversed
)
SELECT book_pk, c AS book_checkout_date, r AS book_returned_date,
       coalesce(best.repair, 'none') AS repair,
       best.s AS proposed_checkout_date, best.e AS proposed_returned_date
FROM proposed
