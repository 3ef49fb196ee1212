WITH spellings AS (
    SELECT column_name, raw_text, count(*) AS row_count, replace(raw_text, '"', '') AS bare
    FROM (SELECT checkout_text AS book_checkout, returned_text AS book_returned FROM loan_rows)
    UNPIVOT (raw_text FOR column_name IN (book_checkout, book_returned))
    GROUP BY ALL
),
readings AS (
    SELECT spellings.*,
           [CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AND text NOT LIKE '%/0000'
                 THEN try_strptime(text, '%d/%m/%Y')::DATE END
            FOR text IN [raw_text, bare,
                         regexp_replace(bare, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')]] AS dates
    FROM spellings
)
SELECT column_name, raw_text, row_count, length(raw_text) - length(bare) AS quote_count,
       dates[1] AS raw_date, dates[2] AS unquoted_date, dates[3] AS cleaned_date
FROM readings
