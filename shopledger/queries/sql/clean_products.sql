-- uses: parsed_products, translations
SELECT product_id, coalesce(english, raw_category) AS category
FROM parsed_products LEFT JOIN translations USING (raw_category)
