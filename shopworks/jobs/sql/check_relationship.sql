SELECT i.* FROM stg_order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)
