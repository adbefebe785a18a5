-- uses: sales
WITH halves AS (
    SELECT customer_id, quarter(order_date) > 2 AS late, sum(price) AS amount,
           count(DISTINCT (order_id, order_date)) AS num_orders
    FROM sales
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT h1.customer_id, h1.amount::DOUBLE / h1.num_orders AS avg_order_value_h1,
       h2.amount::DOUBLE / h2.num_orders AS avg_order_value_h2
FROM halves h1 JOIN halves h2 ON h1.customer_id IS NOT DISTINCT FROM h2.customer_id
WHERE NOT h1.late AND h2.late AND h2.amount * h1.num_orders > h1.amount * h2.num_orders
