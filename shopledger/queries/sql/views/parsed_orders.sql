SELECT line_no,
       if(order_id IN $missing, NULL, order_id) AS order_id,
       if(customer_id IN $missing, NULL, customer_id) AS checkout_id,
       if(order_status IN $missing, NULL, trim(order_status, $padding)) AS order_status,
       if(order_purchase_timestamp IN $missing, NULL, order_purchase_timestamp) AS raw_time,
       CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
                 AND stamp NOT LIKE '0000%'
            THEN try_cast(stamp AS TIMESTAMP) END AS order_date
FROM (SELECT *, trim(order_purchase_timestamp, $padding) AS stamp FROM raw_orders)
