SELECT line_no,
       if(order_id IN $missing, NULL, order_id) AS order_id,
       if(regexp_full_match(place, '[+-]?\d+'), try_cast(place AS INTEGER), NULL) AS order_item_id,
       if(product_id IN $missing, NULL, product_id) AS product_id,
       if(price IN $missing, NULL, price) AS raw_price,
       CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(amount AS DECIMAL(18, 2)) END AS price
FROM (
    SELECT *, trim(order_item_id, $padding) AS place, trim(price, $padding) AS amount
    FROM raw_order_items
)
