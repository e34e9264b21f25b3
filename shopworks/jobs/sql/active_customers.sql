SELECT date_day AS metric_time__day,
       (SELECT count(DISTINCT customer_id) FROM stg_orders WHERE CAST(ordered_at AS DATE) BETWEEN date_day - 6 AND date_day) AS customers_last_7_days,
       (SELECT count(DISTINCT customer_id) FROM stg_orders WHERE CAST(ordered_at AS DATE) BETWEEN date_day - 29 AND date_day) AS customers_last_30_days
FROM spine
