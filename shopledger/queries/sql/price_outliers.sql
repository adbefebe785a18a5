SELECT * REPLACE (price::DOUBLE AS price, median_price::DOUBLE AS median_price)
FROM shop_order_items
JOIN (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM shop_order_items
    WHERE price > 0
    GROUP BY product_id
    HAVING count(*) >= 5
) USING (product_id)
WHERE price > 0
  AND (price > median_price::DECIMAL(38, 2) * 10 OR price::DECIMAL(38, 2) * 10 < median_price)
