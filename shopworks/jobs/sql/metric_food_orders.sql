SELECT CAST(ordered_at AS DATE) AS metric_time__day, count(*) AS food_orders
FROM orders_mart WHERE is_food_order GROUP BY 1
