-- Trailing seven-day orders and all-time revenue of every shop on every day.
, shop_days AS (
    SELECT location_id, date_day
    FROM (SELECT id AS location_id FROM raw_stores UNION SELECT store_id FROM raw_orders), spine
), daily_orders AS (
    SELECT location_id, CAST(ordered_at AS DATE) AS day, count(*) AS n FROM stg_orders GROUP BY ALL
), daily_revenue AS (
    SELECT location_id, CAST(ordered_at AS DATE) AS day, sum(product_price) AS revenue FROM order_items GROUP BY ALL
)
SELECT s.location_id, s.date_day AS metric_time__day,
       (SELECT sum(n) FROM daily_orders o WHERE o.location_id = s.location_id
           AND o.day BETWEEN s.date_day - 6 AND s.date_day) AS orders_last_7_days,
       (SELECT sum(revenue) FROM daily_revenue r WHERE r.location_id = s.location_id
           AND r.day <= s.date_day) AS cumulative_revenue
FROM shop_days s
