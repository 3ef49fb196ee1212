WITH accepted AS (
    SELECT customer_pk, customer_name, row_id FROM delivered_customers WHERE customer_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_pk ORDER BY exported_at DESC NULLS LAST, row_id DESC) = 1
)
FROM accepted
UNION ALL
SELECT customer_pk, customer_name, NULL FROM customers ANTI JOIN accepted USING (customer_pk)
