SELECT customer_signup_at, count(*) AS rows FROM customer_profiles GROUP BY 1
