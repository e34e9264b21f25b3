, months AS (SELECT DISTINCT CAST(date_trunc('month', date_day) AS DATE) AS m FROM spine)
, monthly AS (
    SELECT m.m, coalesce((SELECT sum(product_price) FROM order_items i
                          WHERE i.ordered_at IS NOT NULL
                            AND CAST(date_trunc('month', i.ordered_at) AS DATE) = m.m), 0) AS rev
    FROM months m
)
SELECT cur.m AS metric_time__month,
       (CAST(cur.rev AS DOUBLE) - CAST(prev.rev AS DOUBLE)) * 100 / nullif(CAST(prev.rev AS DOUBLE), 0)
           AS revenue_growth_mom
FROM monthly cur LEFT JOIN monthly prev ON prev.m = CAST(cur.m - INTERVAL 1 MONTH AS DATE)
