SELECT o.order_id, CAST(o.ordered_at AS DATE) AS metric_time__day, c.customer_name, c.customer_type,
       CAST(c.first_ordered_at AS DATE) AS first_ordered_day, sum(o.order_total) AS order_total,
       count(*) AS orders, nullif(count(*) FILTER (WHERE o.order_total >= 20), 0) AS large_order,
       nullif(count(*) FILTER (WHERE o.is_food_order), 0) AS food_orders
FROM orders_mart o LEFT JOIN customers_mart c ON o.customer_id = c.customer_id
GROUP BY 1, 2, 3, 4, 5
