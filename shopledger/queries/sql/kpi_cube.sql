-- uses: states, product_categories
SELECT grouping(order_year, order_status, customer_state, category)::INTEGER AS rolled_up,
       order_year, order_status, customer_state, category,
       coalesce(sum(price), 0)::DOUBLE AS revenue,
       count(DISTINCT order_id) AS num_orders, count(DISTINCT customer_id) AS num_customers
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM shop_orders)
JOIN shop_order_items USING (order_id)
LEFT JOIN states USING (customer_id)
LEFT JOIN product_categories USING (product_id)
GROUP BY CUBE (order_year, order_status, customer_state, category)
HAVING count(*) > 0
