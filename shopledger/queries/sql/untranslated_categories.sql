-- uses: parsed_products, translations, exact_clean_items
SELECT raw_category, count(DISTINCT product_id) AS num_products, count(price) AS num_items,
       coalesce(sum(price), 0)::DOUBLE AS item_value
FROM (SELECT DISTINCT raw_category, product_id FROM parsed_products)
ANTI JOIN (FROM translations WHERE english IS NOT NULL) USING (raw_category)
LEFT JOIN exact_clean_items USING (product_id)
WHERE raw_category IS NOT NULL
GROUP BY ALL
