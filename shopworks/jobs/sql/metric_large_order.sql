SELECT CAST(ordered_at AS DATE) AS metric_time__day, count(*) AS large_order
FROM stg_orders WHERE order_total >= 20 GROUP BY 1
