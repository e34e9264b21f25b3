SELECT CAST(ordered_at AS DATE) AS metric_time__day, sum(tax_paid) AS tax_paid FROM stg_orders GROUP BY 1
