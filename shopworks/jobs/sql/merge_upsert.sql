SELECT id, customer, timezone('UTC', ordered_at) AS ordered_at, store_id, subtotal, tax_paid, order_total
FROM raw_orders WHERE id IS NULL OR id NOT IN (SELECT id FROM valid_feed)
UNION ALL
SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total FROM valid_feed
