SELECT CAST(ordered_at AS DATE) AS metric_time__day,
       CAST(sum(product_price) AS DOUBLE) / nullif(count(product_price), 0) AS average_revenue
FROM order_items GROUP BY 1
