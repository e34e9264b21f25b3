-- Orders of new customers over the landed orders with every id in the feed replaced by its latest valid delivery.
, latest_feed AS (
    SELECT * FROM valid_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1
), refreshed AS (
    SELECT id, customer, CAST(timezone('UTC', ordered_at) AS DATE) AS day FROM raw_orders WHERE id NOT IN (SELECT id FROM latest_feed)
    UNION ALL
    SELECT id, customer, CAST(ordered_at AS DATE) FROM latest_feed
), new_customers AS (
    SELECT customer FROM refreshed GROUP BY customer HAVING count(DISTINCT id) = 1
)
SELECT customer_name, day AS metric_time__day, count(*) AS orders
FROM refreshed JOIN new_customers USING (customer) JOIN customer_ids ON customer = customer_id
GROUP BY 1, 2
