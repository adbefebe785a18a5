WITH months AS (
    SELECT date_trunc('month', order_date) AS first_day,
           coalesce(sum(price), 0) AS revenue, count(DISTINCT order_id) AS num_orders,
           revenue::DOUBLE / num_orders AS aov
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE order_status = 'delivered' AND order_date IS NOT NULL
    GROUP BY first_day
)
SELECT strftime(this.first_day, '%Y-%m') AS order_month, this.revenue::DOUBLE AS revenue,
       this.num_orders, this.aov,
       (this.num_orders - month_ago.num_orders) * month_ago.aov AS volume_effect,
       (this.aov - month_ago.aov) * this.num_orders AS value_effect,
       (this.revenue - year_ago.revenue)::DOUBLE AS year_change
FROM months this
LEFT JOIN months month_ago ON month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.first_day = this.first_day - INTERVAL 1 YEAR
