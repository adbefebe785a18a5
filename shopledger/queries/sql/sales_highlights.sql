-- uses: monthly_revenue, category_revenue, state_summary
SELECT dimension,
       row_number() OVER (report ORDER BY revenue DESC NULLS LAST, label NULLS FIRST)::INTEGER
           AS place,
       label, revenue, revenue / nullif(sum(revenue) OVER report, 0) AS share
FROM (
    SELECT 'month', * FROM monthly_revenue
    UNION ALL SELECT 'category', * FROM category_revenue
    UNION ALL SELECT 'state', customer_state, revenue FROM state_summary
) AS reports(dimension, label, revenue)
WINDOW report AS (PARTITION BY dimension)
QUALIFY place <= 5
