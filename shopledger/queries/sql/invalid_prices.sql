SELECT * REPLACE (price::DOUBLE AS price) FROM shop_order_items WHERE price <= 0
