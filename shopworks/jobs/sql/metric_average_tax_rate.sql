SELECT CAST(opened_at AS DATE) AS metric_time__day, avg(tax_rate) AS average_tax_rate FROM stg_locations GROUP BY 1
