, per_extract AS (
    SELECT customer_id, extracted_at,
           arg_min(customer_country_code, (customer_email IS NULL, customer_email, customer_name IS NULL,
                                           customer_name, customer_country_code IS NULL, customer_country_code,
                                           customer_signup_at IS NULL, customer_signup_at)) AS country
    FROM customer_profiles GROUP BY 1, 2
), flagged AS (
    SELECT *, lag(country) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS prev,
           row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at) AS rn
    FROM per_extract
), versions AS (
    SELECT customer_id, country, extracted_at AS valid_from,
           lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
    FROM flagged WHERE rn = 1 OR prev IS DISTINCT FROM country
)
SELECT CAST(timezone('UTC', o.ordered_at) AS DATE) AS metric_time__day, v.country AS customer_country_code,
       count(*) AS orders
FROM raw_orders o
LEFT JOIN versions v ON o.customer = v.customer_id AND v.valid_from <= o.ordered_at
                     AND (v.valid_to IS NULL OR o.ordered_at < v.valid_to)
GROUP BY 1, 2
