, active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS active_month
    FROM stg_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(active_month) AS cohort_month FROM active GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1
)
SELECT c.cohort_month, a.active_month,
       CAST(date_diff('month', c.cohort_month, a.active_month) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_customers,
       CAST(count(*) AS DOUBLE) / s.cohort_customers AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.active_month, s.cohort_customers
