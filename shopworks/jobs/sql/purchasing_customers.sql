SELECT DISTINCT c.id, c.name FROM raw_customers c
WHERE EXISTS (SELECT 1 FROM raw_orders o WHERE o.customer = c.id)
