-- uses: states, product_categories
SELECT order_id, customer_id, order_date, order_status, product_id,
       count(*) AS quantity, sum(price)::DOUBLE AS revenue,
       customer_state, category, replace(category, '_', ' ') AS category_label,
       year(order_date)::INTEGER AS order_year, strftime(order_date, '%Y-%m') AS order_month
FROM shop_orders
JOIN shop_order_items USING (order_id)
LEFT JOIN states USING (customer_id)
LEFT JOIN product_categories USING (product_id)
GROUP BY ALL
