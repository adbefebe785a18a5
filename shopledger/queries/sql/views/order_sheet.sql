-- uses: sales
SELECT order_id, customer_id, customer_state, order_date, order_value
FROM (SELECT order_id, customer_id, order_date, sum(price) AS order_value FROM sales GROUP BY ALL)
JOIN shop_customers USING (customer_id)
