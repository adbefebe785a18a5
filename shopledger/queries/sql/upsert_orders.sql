-- uses: parsed_orders, parsed_customers
WITH incoming AS (
    SELECT order_id, real_id AS customer_id, order_date, order_status
    FROM parsed_orders o JOIN parsed_customers c USING (checkout_id)
    WHERE order_id IS NOT NULL AND real_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY o.line_no DESC, c.line_no) = 1
)
SELECT i.*, CASE
    WHEN count(t.order_id) = 0 THEN 'inserted'
    WHEN count(*) = 1 AND bool_and(i.customer_id IS NOT DISTINCT FROM t.customer_id
                                   AND i.order_date IS NOT DISTINCT FROM t.order_date
                                   AND i.order_status IS NOT DISTINCT FROM t.order_status)
        THEN 'unchanged'
    ELSE 'updated'
END AS action
FROM incoming i LEFT JOIN shop_orders t ON i.order_id = t.order_id
GROUP BY ALL
UNION ALL
SELECT *, 'kept' FROM shop_orders ANTI JOIN incoming USING (order_id)
