SELECT CAST(ordered_at AS DATE) AS metric_time__day,
       sum(CASE WHEN is_drink_item = 1 THEN product_price ELSE 0 END) AS drink_revenue
FROM order_items GROUP BY 1
