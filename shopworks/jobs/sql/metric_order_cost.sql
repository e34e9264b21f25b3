SELECT CAST(ordered_at AS DATE) AS metric_time__day, sum(order_cost) AS order_cost FROM orders_mart GROUP BY 1
