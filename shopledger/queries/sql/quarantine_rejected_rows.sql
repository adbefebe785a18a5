-- uses: parsed_customers, parsed_orders, parsed_items
SELECT 'raw_customers' AS source_table, line_no, 'repeated_customer' AS reason,
       real_id AS raw_value
FROM parsed_customers
QUALIFY row_number() OVER (PARTITION BY real_id ORDER BY line_no) > 1
UNION ALL
SELECT 'raw_orders', line_no, 'invalid_order_date', raw_time
FROM parsed_orders
WHERE order_date IS NULL
UNION ALL
SELECT 'raw_orders', line_no, 'unknown_customer', checkout_id
FROM parsed_orders
ANTI JOIN (SELECT checkout_id FROM parsed_customers WHERE real_id IS NOT NULL) USING (checkout_id)
WHERE order_date IS NOT NULL
UNION ALL
SELECT 'raw_order_items', line_no, if(price IS NULL, 'invalid_price', 'non_positive_price'),
       raw_price
FROM parsed_items
WHERE coalesce(price, 0) <= 0
