SELECT l.location_name, CAST(o.ordered_at AS DATE) AS metric_time__day, count(*) AS orders,
       sum(o.order_total) AS order_total, sum(o.tax_paid) AS tax_paid,
       count(DISTINCT o.customer_id) AS customers_with_orders
FROM stg_orders o LEFT JOIN (SELECT location_id, min(location_name) AS location_name FROM stg_locations GROUP BY 1) l ON o.location_id = l.location_id
GROUP BY 1, 2
