, counts AS (
    SELECT 'shop_customers' AS name, count(*) AS rows FROM raw_customers
    UNION ALL SELECT 'shop_items', count(*) FROM raw_items
    UNION ALL SELECT 'shop_orders', count(*) FROM raw_orders
    UNION ALL SELECT 'shop_products', count(*) FROM raw_products
    UNION ALL SELECT 'shop_stores', count(*) FROM raw_stores
    UNION ALL SELECT 'shop_supplies', count(*) FROM raw_supplies
    UNION ALL SELECT 'shop_tweets', count(*) FROM raw_tweets
)
SELECT name, rows FROM counts WHERE rows > 0
