FROM (SELECT customer_id, count(*) AS num_rows FROM shop_customers GROUP BY ALL) WHERE num_rows > 1
