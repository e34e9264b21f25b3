SELECT CAST(ordered_at AS DATE) AS metric_time__day, count(DISTINCT location_id) AS locations_with_orders
FROM stg_orders GROUP BY 1
