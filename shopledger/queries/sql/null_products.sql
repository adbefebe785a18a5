SELECT * FROM shop_products WHERE product_id IS NULL OR category IS NULL
