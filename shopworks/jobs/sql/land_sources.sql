, counts AS (
    SELECT 'customers' AS source, count(*) AS rows_read, count(*) FILTER (WHERE id IS NOT NULL) AS rows_loaded FROM raw_customers
    UNION ALL SELECT 'items', count(*), count(*) FILTER (WHERE id IS NOT NULL AND order_id IS NOT NULL) FROM raw_items
    UNION ALL SELECT 'orders', count(*), count(*) FILTER (WHERE id IS NOT NULL AND store_id IS NOT NULL) FROM raw_orders
    UNION ALL SELECT 'products', count(*), count(*) FROM raw_products
    UNION ALL SELECT 'stores', count(*), count(*) FILTER (WHERE id IS NOT NULL) FROM raw_stores
    UNION ALL SELECT 'supplies', count(*), count(*) FILTER (WHERE id IS NOT NULL) FROM raw_supplies
    UNION ALL SELECT 'tweets', count(*), count(*) FILTER (WHERE id IS NOT NULL AND user_id IS NOT NULL) FROM raw_tweets
)
SELECT source, rows_read, rows_loaded, rows_read - rows_loaded AS rows_rejected FROM counts
