WITH records AS (
    SELECT 'customers' AS table_name, [customer_id, customer_city, customer_state] AS cells
    FROM shop_customers
    UNION ALL
    SELECT 'orders', [order_id, customer_id, date_trunc('second', order_date)::TEXT, order_status]
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', [order_id, order_item_id::TEXT, product_id, price::TEXT]
    FROM shop_order_items
    UNION ALL
    SELECT 'products', [product_id, category] FROM shop_products
),
layouts(table_name, header) AS (
    VALUES ('customers', ['customer_id', 'customer_city', 'customer_state']),
           ('orders', ['order_id', 'customer_id', 'order_date', 'order_status']),
           ('order_items', ['order_id', 'order_item_id', 'product_id', 'price']),
           ('products', ['product_id', 'category'])
)
SELECT table_name, column_name, count(cells) AS num_rows,
       count(cells) - count(nullif(cells[place], '')) AS num_nulls,
       count(DISTINCT nullif(cells[place], '')) AS num_distinct
FROM (
    SELECT table_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
    FROM layouts
)
LEFT JOIN records USING (table_name)
GROUP BY ALL
