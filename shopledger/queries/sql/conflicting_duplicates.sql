-- A value in a list of its own counts as distinct even if it is null.
FROM (
    SELECT 'customers' AS table_name, customer_id AS id, count(*) AS num_rows,
           concat_ws(',', if(count(DISTINCT [customer_city]) > 1, 'customer_city', NULL),
                     if(count(DISTINCT [customer_state]) > 1, 'customer_state', NULL))
               AS disputed_columns
    FROM shop_customers
    GROUP BY customer_id
    UNION ALL
    SELECT 'orders', order_id, count(*),
           concat_ws(',', if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
                     if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
                     if(count(DISTINCT [order_status]) > 1, 'order_status', NULL))
    FROM shop_orders
    GROUP BY order_id
    UNION ALL
    SELECT 'products', product_id, count(*), if(count(DISTINCT [category]) > 1, 'category', '')
    FROM shop_products
    GROUP BY product_id
)
WHERE id IS NOT NULL AND disputed_columns <> ''
