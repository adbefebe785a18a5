-- uses: category_revenue
SELECT category, replace(category, '_', ' ') AS category_label, category_revenue
FROM category_revenue
