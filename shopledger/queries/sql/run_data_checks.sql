-- uses: duplicate_customers, duplicate_orders, duplicate_products, table_row_counts
-- uses: null_orders, null_order_items, null_products, invalid_prices
-- uses: orders_without_customer, items_without_order, items_without_product, orders_without_items
SELECT 'rows_' || table_name AS check_name, num_rows FROM table_row_counts
UNION ALL SELECT 'duplicate_customers', count(*) FROM duplicate_customers
UNION ALL SELECT 'duplicate_orders', count(*) FROM duplicate_orders
UNION ALL SELECT 'duplicate_products', count(*) FROM duplicate_products
UNION ALL SELECT 'null_orders', count(*) FROM null_orders
UNION ALL SELECT 'null_order_items', count(*) FROM null_order_items
UNION ALL SELECT 'null_products', count(*) FROM null_products
UNION ALL SELECT 'invalid_prices', count(*) FROM invalid_prices
UNION ALL SELECT 'orders_without_customer', count(*) FROM orders_without_customer
UNION ALL SELECT 'items_without_order', count(*) FROM items_without_order
UNION ALL SELECT 'items_without_product', count(*) FROM items_without_product
UNION ALL SELECT 'orders_without_items', count(*) FROM orders_without_items
