-- uses: scoped_orders
SELECT * FROM scoped_orders JOIN shop_order_items USING (order_id)
