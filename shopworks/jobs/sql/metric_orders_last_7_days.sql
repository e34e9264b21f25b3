SELECT s.date_day AS metric_time__day,
       (SELECT nullif(count(*), 0) FROM stg_orders o
        WHERE CAST(o.ordered_at AS DATE) BETWEEN s.date_day - INTERVAL 6 DAY AND s.date_day) AS orders_last_7_days
FROM spine s
