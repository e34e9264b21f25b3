SELECT customer_id, customer_name, customer_email, customer_country_code, customer_signup_at, customer_surrogate_key
FROM load_changes
QUALIFY row_number() OVER (PARTITION BY customer_surrogate_key ORDER BY extracted_at DESC) = 1
