-- uses: parsed_customers, parsed_orders, parsed_items, parsed_products, translations
WITH paired AS (FROM parsed_orders LEFT JOIN parsed_customers USING (checkout_id)),
named AS (FROM parsed_products LEFT JOIN translations USING (raw_category))
SELECT 'raw_customers' AS metric, count(*) AS value FROM raw_customers
UNION ALL SELECT 'clean_customers', count(*) FROM (SELECT DISTINCT real_id FROM parsed_customers)
UNION ALL SELECT 'invalid_state_length', count(*) FROM parsed_customers
    WHERE length(state) IS DISTINCT FROM 2
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'clean_orders', count(*) FROM paired
    WHERE real_id IS NOT NULL AND order_date IS NOT NULL
UNION ALL SELECT 'invalid_status', count(*) FROM paired
    WHERE coalesce(order_status, '') NOT IN ('created', 'approved', 'invoiced', 'processing',
                                             'shipped', 'delivered', 'canceled', 'unavailable')
UNION ALL SELECT 'invalid_order_date', count(*) FROM paired WHERE order_date IS NULL
UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'clean_order_items', count(*) FROM parsed_items WHERE price > 0
UNION ALL SELECT 'invalid_price', count(*) FROM parsed_items WHERE price IS NULL
UNION ALL SELECT 'non_positive_price', count(*) FROM parsed_items WHERE price <= 0
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'clean_products', count(*) FROM named
UNION ALL SELECT 'translated', count(english) FROM named
UNION ALL SELECT 'untranslated', count(*) - count(english) FROM named
