-- uses: parsed_customers
WITH RECURSIVE links AS (
    SELECT DISTINCT a.real_id AS here, b.real_id AS there
    FROM parsed_customers a JOIN parsed_customers b USING (checkout_id)
    WHERE a.real_id <> b.real_id
),
reached(origin, here) AS (
    SELECT real_id, real_id FROM parsed_customers WHERE real_id IS NOT NULL
    UNION
    SELECT origin, there FROM reached JOIN links USING (here)
)
SELECT origin AS customer_unique_id, min(here) AS group_id, count(*) AS group_size
FROM reached
GROUP BY ALL
