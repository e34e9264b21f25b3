, mark AS (SELECT max(timezone('UTC', ordered_at)) AS m FROM raw_orders)
SELECT feed_seq, id, customer, ordered_at, store_id, subtotal, tax_paid, order_total
FROM valid_feed, mark
WHERE ordered_at > mark.m OR mark.m IS NULL
