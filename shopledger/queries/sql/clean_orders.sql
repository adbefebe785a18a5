-- uses: parsed_orders, parsed_customers
SELECT order_id, real_id AS customer_id, order_date, order_status
FROM parsed_orders JOIN parsed_customers USING (checkout_id)
WHERE real_id IS NOT NULL AND order_date IS NOT NULL
