-- uses: scoped_orders, total_revenue
SELECT (FROM total_revenue) AS revenue, count(order_id) AS num_orders,
       count(DISTINCT customer_id) AS num_customers,
       (FROM total_revenue) / nullif(count(order_id), 0) AS aov
FROM scoped_orders
