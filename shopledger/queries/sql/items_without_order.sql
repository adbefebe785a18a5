SELECT * REPLACE (price::DOUBLE AS price)
FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
