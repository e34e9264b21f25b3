SELECT CAST(ordered_at AS DATE) AS metric_time__day, count(*) AS orders FROM stg_orders GROUP BY 1
