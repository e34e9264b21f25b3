, ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY customer_id, t
               ORDER BY extracted_at DESC, customer_email ASC NULLS LAST, customer_name ASC NULLS LAST,
                        customer_country_code ASC NULLS LAST, customer_signup_at ASC NULLS LAST) AS rn
    FROM customer_profiles,
         (VALUES (TIMESTAMPTZ '2024-01-01 00:00:00+00'), (TIMESTAMPTZ '2025-03-01 00:00:00+00')) AS times(t)
    WHERE extracted_at <= t
), latest AS (
    SELECT customer_id, customer_name, customer_email, customer_country_code, customer_signup_at,
           timezone('UTC', t) AS t
    FROM ranked WHERE rn = 1
), first AS (SELECT * FROM latest WHERE t = TIMESTAMP '2024-01-01 00:00:00'),
   second AS (SELECT * FROM latest WHERE t = TIMESTAMP '2025-03-01 00:00:00'),
   joined AS (
    SELECT f.customer_id AS f_id, s.customer_id AS s_id,
           (f.customer_email IS NOT DISTINCT FROM s.customer_email
            AND f.customer_country_code IS NOT DISTINCT FROM s.customer_country_code) AS same
    FROM first f FULL OUTER JOIN second s ON f.customer_id = s.customer_id
)
SELECT f.customer_id, f.customer_name, f.customer_email, f.customer_country_code, f.customer_signup_at,
       f.t AS valid_from,
       CASE WHEN j.s_id IS NOT NULL AND NOT j.same THEN TIMESTAMP '2025-03-01 00:00:00' END AS valid_to
FROM first f JOIN joined j ON j.f_id = f.customer_id
UNION ALL
SELECT s.customer_id, s.customer_name, s.customer_email, s.customer_country_code, s.customer_signup_at,
       s.t AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM second s JOIN joined j ON j.s_id = s.customer_id
WHERE j.f_id IS NULL OR NOT j.same
