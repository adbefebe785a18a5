-- uses: exact_clean_items
SELECT * REPLACE (price::DOUBLE AS price),
       if(order_id IN (SELECT order_id FROM shop_order_items), 'replaced', 'inserted') AS action
FROM exact_clean_items
WHERE order_id IS NOT NULL
UNION ALL
SELECT * REPLACE (price::DOUBLE AS price), 'kept'
FROM shop_order_items ANTI JOIN exact_clean_items USING (order_id)
