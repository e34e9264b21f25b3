SELECT id, customer, timezone('UTC', ordered_at) AS ordered_at, store_id, subtotal, tax_paid, order_total
FROM raw_orders
