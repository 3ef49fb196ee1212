WITH kept AS (FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL)
SELECT 1::BIGINT AS step, 'load_and_clean_csv' AS function_name, 'lineitem loaded rows' AS action,
       count(*) AS records_effected
FROM lineitem
UNION ALL
SELECT 2, 'load_and_clean_csv', 'lineitem filtered rows', count(*)
FROM lineitem WHERE l_orderkey IS NULL OR l_linenumber IS NULL
UNION ALL
SELECT 3, 'load_and_clean_csv', 'lineitem rows with pk violation',
       count(*) - count(DISTINCT (l_orderkey, l_linenumber))
FROM kept
UNION ALL
SELECT 4, 'flag_returned_before_checkout',
       'shipped_before_order flagged as returned before checkout', count(*)
FROM kept JOIN orders ON l_orderkey = o_orderkey WHERE l_shipdate < o_orderdate
