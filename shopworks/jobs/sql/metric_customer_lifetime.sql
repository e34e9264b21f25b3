SELECT CAST(first_ordered_at AS DATE) AS metric_time__day, CAST(sum(count_lifetime_orders) AS BIGINT) AS count_lifetime_orders,
       sum(lifetime_spend_pretax) AS lifetime_spend_pretax, sum(lifetime_spend) AS lifetime_spend
FROM customers_mart GROUP BY 1
