-- uses: monthly_orders, monthly_revenue, monthly_aov
SELECT order_month, monthly_revenue, num_orders, avg_order_value
FROM monthly_orders
LEFT JOIN monthly_revenue USING (order_month)
LEFT JOIN monthly_aov USING (order_month)
ORDER BY order_month
