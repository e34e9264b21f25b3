, r AS (SELECT CAST(ordered_at AS DATE) AS d, coalesce(sum(product_price), 0) AS revenue FROM order_items GROUP BY 1)
, c AS (SELECT CAST(ordered_at AS DATE) AS d, sum(order_cost) AS order_cost FROM orders_mart GROUP BY 1)
SELECT coalesce(r.d, c.d) AS metric_time__day, r.revenue - c.order_cost AS order_gross_profit
FROM r FULL OUTER JOIN c ON r.d IS NOT DISTINCT FROM c.d
