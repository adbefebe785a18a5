-- uses: scoped_orders
SELECT order_month, count(order_id) AS num_orders FROM scoped_orders GROUP BY ALL ORDER BY ALL
