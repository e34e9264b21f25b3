, totals AS (
    SELECT store_id AS location_id, false AS chain, order_total FROM raw_orders
    UNION ALL
    SELECT NULL, true, order_total FROM raw_orders
), ranked AS (
    SELECT *, count(order_total) OVER (PARTITION BY location_id, chain) AS n,
           row_number() OVER (PARTITION BY location_id, chain ORDER BY order_total NULLS LAST) AS place
    FROM totals
)
SELECT location_id, max(n) AS orders, max(CASE WHEN place = (n + 1) // 2 THEN order_total END) * 0.01 AS median_order_total,
       max(CASE WHEN place = (9 * n + 9) // 10 THEN order_total END) * 0.01 AS p90_order_total
FROM ranked GROUP BY location_id, chain
