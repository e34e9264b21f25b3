SELECT product_id, product_name, CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time__month,
       count(*) AS items_sold, coalesce(sum(product_price), 0) AS revenue
FROM order_items GROUP BY 1, 2, 3
