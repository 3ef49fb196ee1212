WITH observed AS (
    SELECT customer_pk, customer_name, exported_at FROM delivered_customers
    WHERE customer_name IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_pk, exported_at)
    UNION ALL
    SELECT customer_pk, customer_name, NULL FROM first_names WHERE customer_name IS NOT NULL
),
changes AS (
    FROM observed
    QUALIFY customer_name IS DISTINCT FROM
        lag(customer_name) OVER (PARTITION BY customer_pk ORDER BY exported_at NULLS FIRST)
)
SELECT customer_pk, row_number() OVER in_time AS version_no, customer_name,
       exported_at AS valid_from, lead(exported_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY customer_pk ORDER BY exported_at NULLS FIRST)
