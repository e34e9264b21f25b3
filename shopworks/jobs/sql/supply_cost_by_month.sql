, sold AS (
    SELECT product_id, CAST(date_trunc('month', ordered_at) AS DATE) AS metric_time__month, count(*) AS items_sold
    FROM order_items WHERE product_id IS NOT NULL GROUP BY 1, 2
)
SELECT s.supply_id, s.supply_name, sold.metric_time__month, sum(sold.items_sold) AS items_using,
       sum(s.supply_cost * sold.items_sold) AS supply_cost
FROM sold JOIN stg_supplies s ON s.product_id = sold.product_id
GROUP BY 1, 2, 3
