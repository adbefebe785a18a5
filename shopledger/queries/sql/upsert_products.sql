-- uses: parsed_products, translations
WITH incoming AS (
    SELECT product_id, coalesce(english, raw_category) AS category
    FROM parsed_products LEFT JOIN translations USING (raw_category)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC, english) = 1
)
SELECT i.*, CASE
    WHEN count(t.product_id) = 0 THEN 'inserted'
    WHEN count(*) = 1 AND bool_and(i.category IS NOT DISTINCT FROM t.category) THEN 'unchanged'
    ELSE 'updated'
END AS action
FROM incoming i LEFT JOIN shop_products t ON i.product_id = t.product_id
GROUP BY ALL
UNION ALL
SELECT *, 'kept' FROM shop_products ANTI JOIN incoming USING (product_id)
