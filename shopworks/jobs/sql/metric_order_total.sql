SELECT CAST(ordered_at AS DATE) AS metric_time__day, sum(order_total) AS order_total FROM stg_orders GROUP BY 1
