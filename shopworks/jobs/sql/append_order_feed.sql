SELECT feed_seq, id, customer, ordered_at, store_id, subtotal, tax_paid, order_total FROM valid_feed
