-- uses: sales
SELECT product_id, amount::DOUBLE AS revenue, revenue_rank,
       so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
            WHEN (so_far - amount) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(amount) OVER ranking AS so_far,
           sum(amount) OVER () AS total
    FROM (SELECT product_id, sum(price) AS amount FROM sales GROUP BY ALL)
    WHERE product_id IS NOT NULL AND amount > 0
    WINDOW ranking AS (ORDER BY amount DESC, product_id)
)
