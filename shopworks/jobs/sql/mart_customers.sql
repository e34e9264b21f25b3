SELECT c.customer_id, c.customer_name, s.count_lifetime_orders, s.first_ordered_at, s.last_ordered_at,
       s.lifetime_spend_pretax, s.lifetime_tax_paid, s.lifetime_spend,
       CASE WHEN s.count_lifetime_orders > 1 THEN 'returning' ELSE 'new' END AS customer_type
FROM customer_ids c
LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS count_lifetime_orders,
           min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at,
           sum(subtotal) AS lifetime_spend_pretax, sum(tax_paid) AS lifetime_tax_paid, sum(order_total) AS lifetime_spend
    FROM stg_orders
    WHERE customer_id IS NOT NULL AND ordered_at < TIMESTAMP '2024-01-01 00:00:00'
    GROUP BY customer_id
) s ON c.customer_id = s.customer_id
