SELECT c.customer_name, CAST(o.ordered_at AS DATE) AS metric_time__day, count(*) AS orders
FROM stg_orders o JOIN customers_mart c ON o.customer_id = c.customer_id
WHERE c.customer_type = 'new'
GROUP BY 1, 2
