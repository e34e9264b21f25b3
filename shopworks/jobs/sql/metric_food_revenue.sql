SELECT CAST(ordered_at AS DATE) AS metric_time__day,
       sum(CASE WHEN is_food_item = 1 THEN product_price ELSE 0 END) AS food_revenue
FROM order_items GROUP BY 1
