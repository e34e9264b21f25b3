-- The customer mart over the landed orders with every id in the feed replaced by its latest valid delivery.
, latest_feed AS (
    SELECT * FROM valid_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1
), refreshed AS (
    SELECT id, customer, timezone('UTC', ordered_at) AS ordered_at, subtotal, tax_paid, order_total
    FROM raw_orders WHERE id NOT IN (SELECT id FROM latest_feed)
    UNION ALL
    SELECT id, customer, ordered_at, subtotal, tax_paid, order_total FROM latest_feed
), totals AS (
    SELECT customer, count(DISTINCT id) AS n, date_trunc('day', min(ordered_at)) AS first_day,
           date_trunc('day', max(ordered_at)) AS last_day, CAST(sum(subtotal) * 0.01 AS DECIMAL(29, 2)) AS pretax,
           CAST(sum(tax_paid) * 0.01 AS DECIMAL(29, 2)) AS tax, CAST(sum(order_total) * 0.01 AS DECIMAL(29, 2)) AS spend
    FROM refreshed GROUP BY customer
)
SELECT customer_id, customer_name, n AS count_lifetime_orders, first_day AS first_ordered_at,
       last_day AS last_ordered_at, pretax AS lifetime_spend_pretax, tax AS lifetime_tax_paid, spend AS lifetime_spend,
       CASE WHEN n > 1 THEN 'returning' ELSE 'new' END AS customer_type
FROM customer_ids LEFT JOIN totals ON customer = customer_id
