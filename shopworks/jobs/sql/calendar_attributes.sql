, t AS (SELECT id, ordered_at, timezone('UTC', ordered_at) AS u FROM raw_orders)
SELECT id, u AS ordered_at, CAST(isodow(u) - 1 AS INTEGER) AS weekday, isodow(u) >= 6 AS is_weekend,
       CAST(hour(u) * 60 + minute(u) AS INTEGER) AS minute_of_day,
       CASE WHEN u IS NULL THEN NULL
            WHEN month(u) * 100 + day(u) >= 1221 THEN 'winter'
            WHEN month(u) * 100 + day(u) >= 921 THEN 'fall'
            WHEN month(u) * 100 + day(u) >= 621 THEN 'summer'
            WHEN month(u) * 100 + day(u) >= 321 THEN 'spring'
            ELSE 'winter' END AS season
FROM t
