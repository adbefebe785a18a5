-- uses: exact_clean_items
SELECT * REPLACE (price::DOUBLE AS price) FROM exact_clean_items
