WITH customers AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'null_value'
        WHEN row_number() OVER (PARTITION BY customer_id) > 1 THEN 'duplicate'
        ELSE 'kept'
    END AS outcome
    FROM shop_customers
), products AS (
    SELECT *, CASE
        WHEN product_id IS NULL THEN 'null_value'
        WHEN row_number() OVER (PARTITION BY product_id) > 1 THEN 'duplicate'
        ELSE 'kept'
    END AS outcome
    FROM shop_products
), orders AS (
    SELECT *, CASE
        WHEN has_null THEN 'null_value'
        WHEN row_number() OVER (
            PARTITION BY order_id, has_null
            ORDER BY customer_id, order_date, order_status NULLS LAST
        ) > 1 THEN 'duplicate'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE outcome = 'kept')
            THEN 'orphan'
    END AS outcome
    FROM (
        SELECT *, order_id IS NULL OR customer_id IS NULL OR order_date IS NULL AS has_null
        FROM shop_orders
    )
), items AS (
    SELECT *, CASE
        WHEN has_null THEN 'null_value'
        WHEN price <= 0 THEN 'invalid_price'
        WHEN row_number() OVER (
            PARTITION BY order_id, order_item_id, has_null, price <= 0 ORDER BY product_id, price
        ) > 1 THEN 'duplicate'
        WHEN product_id NOT IN (SELECT product_id FROM products WHERE outcome = 'kept')
            OR order_id NOT IN (SELECT order_id FROM orders WHERE outcome IS NULL) THEN 'orphan'
        ELSE 'kept'
    END AS outcome
    FROM (
        SELECT *, order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR price IS NULL
            AS has_null
        FROM shop_order_items
    )
)
SELECT table_name, outcome, count(*) AS num_rows, coalesce(sum(price), 0)::DOUBLE AS item_value
FROM (
    SELECT 'order_items' AS table_name, outcome, price FROM items
    UNION ALL SELECT 'customers', outcome, NULL FROM customers
    UNION ALL SELECT 'products', outcome, NULL FROM products
    UNION ALL
    SELECT 'orders', CASE
        WHEN outcome IS NOT NULL THEN outcome
        WHEN order_id IN (SELECT order_id FROM items WHERE items.outcome = 'kept') THEN 'kept'
        ELSE 'no_items'
    END, NULL
    FROM orders
)
GROUP BY ALL
