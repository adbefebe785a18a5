-- uses: scoped_orders
WITH placed AS (
    SELECT price, CASE
        WHEN order_id IN (SELECT order_id FROM scoped_orders) THEN 'counted'
        WHEN order_id IN (SELECT order_id FROM shop_orders WHERE year(order_date) = 2017)
            THEN 'not_delivered'
        WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'other_year'
        ELSE 'no_order'
    END AS place
    FROM shop_order_items
    UNION ALL
    SELECT price, 'counted_again'
    FROM shop_order_items
    JOIN (FROM scoped_orders QUALIFY row_number() OVER (PARTITION BY order_id) > 1) USING (order_id)
)
SELECT bucket, count(place) AS num_items, coalesce(sum(price), 0)::DOUBLE AS item_value
FROM unnest(['no_order', 'other_year', 'not_delivered', 'counted', 'counted_again']) AS b(bucket)
LEFT JOIN placed ON place = bucket
GROUP BY ALL
