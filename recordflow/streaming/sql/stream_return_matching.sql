SELECT book_pk, min(exported_at) FILTER (returned_text IS NULL) AS opened_at,
       min(exported_at) FILTER (returned_text IS NOT NULL) AS closed_at,
       CASE WHEN opened_at IS NULL THEN 'no_checkout'
            WHEN closed_at IS NULL THEN 'no_return'
            WHEN closed_at < opened_at THEN 'return_first'
            ELSE 'matched' END AS status
FROM delivered_loans
WHERE exported_at IS NOT NULL
GROUP BY book_pk
