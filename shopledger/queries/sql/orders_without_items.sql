SELECT * FROM shop_orders ANTI JOIN shop_order_items USING (order_id)
