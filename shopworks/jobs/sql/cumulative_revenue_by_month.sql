, daily AS (SELECT CAST(ordered_at AS DATE) AS d, sum(product_price) AS rev
            FROM order_items WHERE ordered_at IS NOT NULL GROUP BY 1)
, cum AS (
    SELECT s.date_day, sum(daily.rev) OVER (ORDER BY s.date_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
    FROM spine s LEFT JOIN daily ON daily.d = s.date_day
)
SELECT CAST(date_trunc('month', date_day) AS DATE) AS metric_time__month, arg_min(c, date_day) AS cumulative_revenue
FROM cum GROUP BY 1
