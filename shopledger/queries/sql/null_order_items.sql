SELECT * REPLACE (price::DOUBLE AS price)
FROM shop_order_items
WHERE order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR price IS NULL
