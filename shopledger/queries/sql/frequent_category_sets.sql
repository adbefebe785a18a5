-- uses: sales, product_categories
WITH RECURSIVE contents AS (
    SELECT *, count(DISTINCT customer_id) OVER () AS baskets
    FROM (
        SELECT DISTINCT customer_id, category FROM sales JOIN product_categories USING (product_id)
        WHERE customer_id IS NOT NULL AND category IS NOT NULL
    )
),
holders(customer_id, members, baskets) AS (
    SELECT DISTINCT customer_id, []::TEXT[], baskets FROM contents
    UNION ALL
    SELECT customer_id, list_append(members, category), baskets
    FROM holders JOIN contents USING (customer_id, baskets)
    WHERE len(members) = 0 OR category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category) * 1000 >= greatest(baskets, 5000)
)
SELECT array_to_string(members, '|') AS categories, len(members)::INTEGER AS set_size,
       count(*) AS num_customers, count(*) / baskets AS support
FROM holders
WHERE len(members) > 0
GROUP BY members, baskets
