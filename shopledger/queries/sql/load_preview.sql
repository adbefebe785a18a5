-- uses: merge_customers, upsert_orders, replace_order_items, upsert_products
SELECT table_name, action, count(*) AS num_rows
FROM (
    SELECT 'customers' AS table_name, action FROM merge_customers
    UNION ALL SELECT 'orders', action FROM upsert_orders
    UNION ALL SELECT 'order_items', action FROM replace_order_items
    UNION ALL SELECT 'products', action FROM upsert_products
)
WHERE action <> 'kept'
GROUP BY ALL
