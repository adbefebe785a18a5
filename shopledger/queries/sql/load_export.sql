-- uses: merge_customers, upsert_orders, upsert_products, exact_clean_items
WITH merged_items AS (
    FROM exact_clean_items WHERE order_id IS NOT NULL
    UNION ALL
    FROM shop_order_items ANTI JOIN exact_clean_items USING (order_id)
)
SELECT metric, given.amount AS value_before, loaded.amount AS value_after
FROM $(shop_metrics) AS given
JOIN (
    WITH shop_customers AS (SELECT * EXCLUDE (action) FROM merge_customers),
         shop_orders AS (SELECT * EXCLUDE (action) FROM upsert_orders),
         shop_order_items AS (FROM merged_items),
         shop_products AS (SELECT * EXCLUDE (action) FROM upsert_products)
    FROM $(shop_metrics)
) AS loaded USING (metric)
