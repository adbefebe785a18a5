-- uses: sales, states, product_categories
SELECT customer_state,
       row_number() OVER (in_state ORDER BY amount DESC, category NULLS FIRST)::INTEGER
           AS category_rank,
       category, amount::DOUBLE AS revenue,
       amount::DOUBLE / nullif(sum(amount) OVER in_state, 0)::DOUBLE AS state_share
FROM (
    SELECT customer_state, category, coalesce(sum(price), 0) AS amount
    FROM sales
    LEFT JOIN states USING (customer_id)
    LEFT JOIN product_categories USING (product_id)
    GROUP BY ALL
)
WINDOW in_state AS (PARTITION BY customer_state)
QUALIFY category_rank <= 3
