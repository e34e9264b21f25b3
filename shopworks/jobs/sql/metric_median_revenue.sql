SELECT CAST(ordered_at AS DATE) AS metric_time__day, quantile_disc(product_price, 0.5) AS median_revenue
FROM order_items GROUP BY 1
