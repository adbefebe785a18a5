-- uses: sales
SELECT category, sum(price)::DOUBLE AS category_revenue
FROM sales JOIN shop_products USING (product_id)
GROUP BY ALL
ORDER BY category_revenue DESC NULLS LAST, category NULLS FIRST
