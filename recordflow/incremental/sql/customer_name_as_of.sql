SELECT loan.row_id, book_pk, book_customer_fk,
       coalesce(sent.customer_name, first_names.customer_name, 'Unknown Customer') AS customer_name,
       CASE WHEN sent.customer_name IS NOT NULL THEN 'delivery'
            WHEN first_names.customer_name IS NOT NULL THEN 'extract'
            ELSE 'none' END AS name_source
FROM delivered_loans AS loan
LEFT JOIN first_names ON first_names.customer_pk = book_customer_fk
LEFT JOIN (FROM delivered_customers WHERE customer_name IS NOT NULL) AS sent
    ON sent.customer_pk = book_customer_fk
   AND sent.exported_at <= coalesce(loan.exported_at, loan.received_at)
QUALIFY row_number() OVER (
    PARTITION BY loan.row_id ORDER BY sent.exported_at DESC, sent.row_id DESC) = 1
