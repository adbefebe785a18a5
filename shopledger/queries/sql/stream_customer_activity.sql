-- uses: purchases
SELECT customer_id, count(*) AS num_orders, min(placed_at) AS first_order_at,
       list(placed_at ORDER BY placed_at)[2] AS second_order_at, max(placed_at) AS last_order_at,
       if(count(*) > 1, 'repeat', 'one-time') AS customer_type
FROM (SELECT customer_id, order_id, min(order_date) AS placed_at FROM purchases GROUP BY ALL)
WHERE order_id IS NOT NULL
GROUP BY customer_id
