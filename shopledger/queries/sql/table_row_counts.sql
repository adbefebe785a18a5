SELECT *
FROM (
    VALUES ('customers', (SELECT count(*) FROM shop_customers)),
           ('orders', (SELECT count(*) FROM shop_orders)),
           ('order_items', (SELECT count(*) FROM shop_order_items)),
           ('products', (SELECT count(*) FROM shop_products))
) AS sizes(table_name, num_rows)
