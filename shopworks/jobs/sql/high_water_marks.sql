SELECT 'orders' AS table_name, timezone('UTC', max(ordered_at)) AS max_time FROM raw_orders
UNION ALL
SELECT 'tweets' AS table_name, timezone('UTC', max(tweeted_at)) AS max_time FROM raw_tweets
