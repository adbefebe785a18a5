SELECT order_id, order_item_id, sum(copies)::BIGINT AS num_rows, count(*) AS num_versions
FROM (SELECT *, count(*) AS copies FROM shop_order_items GROUP BY ALL)
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY order_id, order_item_id
HAVING num_rows > 1
