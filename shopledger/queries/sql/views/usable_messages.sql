SELECT *
FROM order_changes
WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND changed_at IS NOT NULL
