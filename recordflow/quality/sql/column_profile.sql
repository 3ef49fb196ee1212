WITH cells AS (
    SELECT 'loans_raw' AS table_name, *
    FROM loans_raw UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers_raw', *
    FROM customers_raw UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT table_name, column_name, CASE WHEN raw NOT IN missing THEN raw END AS text,
           regexp_matches(text, '^[\t-\r\x{85}\pZ]|[\t-\r\x{85}\pZ]$') AS is_padded,
           count(text) OVER (PARTITION BY table_name, column_name, raw) AS uses
    FROM cells, tokens
)
SELECT table_name, column_name, count(uses) AS row_count, count(uses) - count(text) AS missing_count,
       count(DISTINCT text) AS distinct_count, count(*) FILTER (is_padded) AS padded_count,
       coalesce(sum(length(text) - length(replace(text, '"', ''))), 0)::BIGINT AS quote_total,
       min(length(text)) AS min_length, max(length(text)) AS max_length,
       first(text ORDER BY uses DESC, text) AS top_value, coalesce(max(uses), 0) AS top_count
FROM (
    SELECT 'loans_raw' AS table_name, column_name FROM (DESCRIBE loans_raw)
    UNION ALL
    SELECT 'customers_raw', column_name FROM (DESCRIBE customers_raw)
)
LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
