SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, feed_seq
FROM valid_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1
