, target AS (
    SELECT customer_id, customer_name, customer_email, customer_country_code, customer_signup_at, customer_surrogate_key
    FROM load_changes WHERE extracted_at < TIMESTAMP '2024-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY customer_surrogate_key ORDER BY extracted_at DESC) = 1
), batch AS (
    SELECT customer_id, customer_name, customer_email, customer_country_code, customer_signup_at, customer_surrogate_key
    FROM profile_keys
    WHERE extracted_at >= TIMESTAMP '2024-01-01 00:00:00'
      AND customer_signup_at > (SELECT max(customer_signup_at) FROM target)
    QUALIFY row_number() OVER (
        PARTITION BY customer_surrogate_key
        ORDER BY customer_signup_at ASC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST,
                 customer_email ASC NULLS LAST, customer_country_code ASC NULLS LAST) = 1
)
SELECT * FROM target WHERE customer_surrogate_key NOT IN (SELECT customer_surrogate_key FROM batch)
UNION ALL
SELECT * FROM batch
