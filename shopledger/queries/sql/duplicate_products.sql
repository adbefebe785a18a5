FROM (SELECT product_id, count(*) AS num_rows FROM shop_products GROUP BY ALL) WHERE num_rows > 1
