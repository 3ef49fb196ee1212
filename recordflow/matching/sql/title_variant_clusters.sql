WITH RECURSIVE titles AS (
    SELECT title, count(*) AS loan_count FROM loans WHERE title IS NOT NULL GROUP BY ALL
),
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
)
SELECT own.title, own.loan_count,
       first(member ORDER BY other.loan_count DESC, member) AS canonical_title,
       count(*) AS cluster_size
FROM reachable JOIN titles AS own USING (title) JOIN titles AS other ON other.title = member
GROUP BY own.title, own.loan_count
