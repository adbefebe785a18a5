SELECT line_no,
       if(product_id IN $missing, NULL, product_id) AS product_id,
       if(product_category_name IN $missing, NULL, trim(product_category_name, $padding))
           AS raw_category
FROM raw_products
