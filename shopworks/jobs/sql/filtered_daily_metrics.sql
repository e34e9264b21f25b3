, shop AS (SELECT DISTINCT location_id FROM stg_locations WHERE location_name = 'Harbor Row')
, o AS (SELECT CAST(ordered_at AS DATE) AS d, count(*) AS orders, sum(order_total) AS order_total
        FROM stg_orders WHERE location_id IN (SELECT location_id FROM shop) GROUP BY 1)
, r AS (SELECT CAST(ordered_at AS DATE) AS d, coalesce(sum(product_price), 0) AS revenue
        FROM order_items WHERE location_id IN (SELECT location_id FROM shop) GROUP BY 1)
SELECT coalesce(o.d, r.d) AS metric_time__day, o.orders, o.order_total, r.revenue
FROM o FULL OUTER JOIN r ON o.d IS NOT DISTINCT FROM r.d
