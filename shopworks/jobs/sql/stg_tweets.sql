SELECT id AS tweet_id, user_id AS customer_id, timezone('UTC', tweeted_at) AS tweeted_at, content FROM raw_tweets
