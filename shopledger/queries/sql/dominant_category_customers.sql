-- uses: sales
WITH spend AS (
    SELECT customer_id, category, sum(price) AS amount
    FROM sales JOIN shop_products USING (product_id)
    GROUP BY ALL
)
SELECT own.customer_id, own.category AS top_category, own.amount::DOUBLE AS top_category_revenue,
       sum(any_one.amount)::DOUBLE AS total_revenue,
       top_category_revenue / nullif(total_revenue, 0) AS pct_of_total
FROM spend own JOIN spend any_one ON own.customer_id IS NOT DISTINCT FROM any_one.customer_id
GROUP BY own.customer_id, own.category, own.amount
HAVING count(*) > 1 AND own.amount = max(any_one.amount) AND own.amount * 2 > sum(any_one.amount)
