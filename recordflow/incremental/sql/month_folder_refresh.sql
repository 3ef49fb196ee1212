SELECT checkout_month, count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'removed') AS rows_removed,
       count(*) FILTER (kind = 'added') AS rows_added,
       count(*) FILTER (kind = 'after') AS rows_after,
       rows_removed + rows_added > 0 AS rewritten
FROM (
    SELECT checkout_month, 'before' AS kind FROM loans
    UNION ALL SELECT checkout_month, 'removed' FROM loans SEMI JOIN latest_loans USING (book_pk)
    UNION ALL SELECT checkout_month, 'added' FROM latest_loans
    UNION ALL SELECT checkout_month, 'after' FROM current_loans
)
GROUP BY checkout_month
