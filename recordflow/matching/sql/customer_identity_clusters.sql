WITH RECURSIVE names AS (
    SELECT DISTINCT customer_pk,
           nullif(lower(trim(regexp_replace(customer_name, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')), '') AS name
    FROM all_customer_rows WHERE customer_pk IS NOT NULL
),
reachable AS (
    SELECT customer_pk, customer_pk AS member FROM names
    UNION
    SELECT reachable.customer_pk, other.customer_pk
    FROM reachable
    JOIN names AS one ON one.customer_pk = member
    JOIN names AS other ON other.name = one.name
)
SELECT customer_pk, min(member) AS cluster_pk, count(*) AS cluster_size FROM reachable GROUP BY ALL
