WITH compared AS (
    SELECT sent.book_pk, sent.row_id, count(kept.book_pk) AS stored_rows, concat_ws(',',
        CASE WHEN bool_or(sent.book_name IS DISTINCT FROM kept.book_name) THEN 'book_name' END,
        CASE WHEN bool_or(sent.book_checkout_date IS DISTINCT FROM kept.book_checkout_date)
             THEN 'book_checkout_date' END,
        CASE WHEN bool_or(sent.book_returned_date IS DISTINCT FROM kept.book_returned_date)
             THEN 'book_returned_date' END,
        CASE WHEN bool_or(sent.maximum_days_to_borrow IS DISTINCT FROM kept.maximum_days_to_borrow)
             THEN 'maximum_days_to_borrow' END,
        CASE WHEN bool_or(sent.book_customer_fk IS DISTINCT FROM kept.book_customer_fk)
             THEN 'book_customer_fk' END) AS differing
    FROM latest_loans AS sent LEFT JOIN loans AS kept ON sent.book_pk = kept.book_pk
    GROUP BY sent.book_pk, sent.row_id
)
SELECT book_pk, row_id,
       CASE WHEN stored_rows = 0 THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END
           AS change_kind,
       CASE WHEN stored_rows = 0 THEN '' ELSE differing END AS changed_fields
FROM compared
