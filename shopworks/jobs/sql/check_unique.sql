SELECT order_id, count(*) AS n FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
