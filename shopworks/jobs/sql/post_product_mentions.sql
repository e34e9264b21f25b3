-- Distinct posts naming each product, and those by authors who had bought it by the day of the post.
, names AS (
    SELECT DISTINCT sku, trim(lower(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'))) AS name
    FROM raw_products WHERE sku IS NOT NULL AND trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g')) <> ''
), mentions AS (
    SELECT DISTINCT n.sku, t.id, t.user_id, CAST(timezone('UTC', t.tweeted_at) AS DATE) AS day
    FROM raw_tweets t
    JOIN names n ON contains(lower(regexp_replace(t.content, '[ \t\r\n]+', ' ', 'g')), n.name)
), purchases AS (
    SELECT o.customer, i.sku, min(CAST(timezone('UTC', o.ordered_at) AS DATE)) AS day
    FROM raw_orders o JOIN raw_items i ON i.order_id = o.id GROUP BY ALL
)
SELECT s.sku AS product_id, count(DISTINCT m.id) AS posts,
       count(DISTINCT m.id) FILTER (p.day <= m.day) AS posts_by_buyers
FROM (SELECT DISTINCT sku FROM names) s
LEFT JOIN mentions m ON m.sku = s.sku
LEFT JOIN purchases p ON p.customer = m.user_id AND p.sku = m.sku
GROUP BY s.sku
