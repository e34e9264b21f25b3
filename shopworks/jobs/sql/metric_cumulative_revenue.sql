, daily AS (SELECT CAST(ordered_at AS DATE) AS d, sum(product_price) AS rev
            FROM order_items WHERE ordered_at IS NOT NULL GROUP BY 1)
SELECT s.date_day AS metric_time__day,
       sum(daily.rev) OVER (ORDER BY s.date_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM spine s LEFT JOIN daily ON daily.d = s.date_day
