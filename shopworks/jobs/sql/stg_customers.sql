, hashed AS (SELECT id, name, md5(coalesce(CAST(id AS VARCHAR), '')) AS h FROM raw_customers)
SELECT id AS customer_id, name AS customer_name,
       'customer.' || substr(h, 1, 12) || '@example.com' AS customer_email,
       list_extract(['US', 'GB', 'DE', 'FR', 'NL', 'ES', 'IT', 'CA', 'AU', 'JP', 'BR', 'IN'],
                    CAST(('0x' || substr(h, 13, 8))::BIGINT % 12 + 1 AS INTEGER)) AS customer_country_code,
       CAST(DATE '2018-01-01' + INTERVAL (('0x' || substr(h, 21, 8))::BIGINT % 1825) DAY AS DATE) AS customer_signup_at
FROM hashed
