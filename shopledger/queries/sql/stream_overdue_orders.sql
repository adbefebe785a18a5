SELECT order_id, min(changed_at) AS opened_at,
       min(changed_at) FILTER (order_status IN ('delivered', 'canceled', 'unavailable'))
           AS closed_at
FROM order_changes
WHERE order_id IS NOT NULL AND changed_at IS NOT NULL
GROUP BY order_id
QUALIFY coalesce(closed_at, max(max(changed_at)) OVER ()) > opened_at + INTERVAL 720 HOURS
