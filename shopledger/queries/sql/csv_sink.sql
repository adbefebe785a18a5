SELECT table_name, nullif(cells[1], '') AS field_1, nullif(cells[2], '') AS field_2,
       nullif(cells[3], '') AS field_3, nullif(cells[4], '') AS field_4
FROM (
    SELECT 'customers' AS table_name, [customer_id, customer_city, customer_state] AS cells
    FROM shop_customers
    UNION ALL
    SELECT 'orders',
           [order_id, customer_id, strftime(order_date, '%Y-%m-%d %H:%M:%S'), order_status]
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', [order_id, order_item_id::TEXT, product_id, price::TEXT]
    FROM shop_order_items
    UNION ALL
    SELECT 'products', [product_id, category] FROM shop_products
)
