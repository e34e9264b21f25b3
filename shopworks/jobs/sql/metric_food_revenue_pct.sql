SELECT CAST(ordered_at AS DATE) AS metric_time__day,
       CAST(sum(CASE WHEN is_food_item = 1 THEN product_price ELSE 0 END) AS DOUBLE)
           / nullif(CAST(coalesce(sum(product_price), 0) AS DOUBLE), 0) AS food_revenue_pct
FROM order_items GROUP BY 1
