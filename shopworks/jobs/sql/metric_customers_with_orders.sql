SELECT CAST(ordered_at AS DATE) AS metric_time__day, count(DISTINCT customer_id) AS customers_with_orders
FROM stg_orders GROUP BY 1
