SELECT customer_id, min(customer_state) AS customer_state FROM shop_customers GROUP BY ALL
