SELECT product_id, min(category) AS category FROM shop_products GROUP BY ALL
