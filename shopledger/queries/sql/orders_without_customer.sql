SELECT * FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
