SELECT column_name,
       regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share,
       min(text) AS example
FROM loans_raw UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE books))), tokens
WHERE text NOT IN missing
GROUP BY column_name, shape
