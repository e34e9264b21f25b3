SELECT CAST(date_trunc('week', ordered_at) AS DATE) AS metric_time__week, coalesce(sum(product_price), 0) AS revenue
FROM order_items GROUP BY 1
