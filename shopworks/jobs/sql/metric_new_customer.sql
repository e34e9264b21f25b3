SELECT CAST(o.ordered_at AS DATE) AS metric_time__day, count(DISTINCT o.customer_id) AS new_customer
FROM stg_orders o JOIN customers_mart c ON o.customer_id = c.customer_id
WHERE c.customer_type = 'new'
GROUP BY 1
