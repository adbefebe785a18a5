-- uses: scoped_orders
-- The percentage is rounded half up in whole numbers.
SELECT *, (20000 * num_customers // sum(num_customers) OVER () + 1) // 2 / 100 AS pct_customers
FROM (
    SELECT customer_type, count(*) AS num_customers
    FROM (
        SELECT if(count(*) > 1, 'repeat', 'one-time') AS customer_type
        FROM scoped_orders
        GROUP BY customer_id
    )
    GROUP BY ALL
)
ORDER BY num_customers DESC, customer_type
