SELECT product_id, count(*) AS num_items, (sum(count(*)) OVER ())::BIGINT AS total_items
FROM shop_order_items
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY num_items * 200 >= total_items
