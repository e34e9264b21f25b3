, daily AS (SELECT CAST(ordered_at AS DATE) AS d, count(*) AS n FROM stg_orders WHERE ordered_at IS NOT NULL GROUP BY 1)
SELECT s.date_day AS metric_time__day, coalesce(daily.n, 0) AS orders_fill_nulls_with_zero
FROM spine s LEFT JOIN daily ON daily.d = s.date_day
