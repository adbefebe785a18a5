FROM (SELECT order_id, count(*) AS num_rows FROM shop_orders GROUP BY ALL) WHERE num_rows > 1
