, saves AS (
    SELECT customer_id, upper(customer_country_code) AS code, timezone('UTC', changed_at) AS changed_at
    FROM profile_changes QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_seq DESC) = 1
), starts AS (
    SELECT * FROM (SELECT *, lag(code) OVER w AS earlier, row_number() OVER w AS n FROM saves WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at))
    WHERE n = 1 OR earlier IS DISTINCT FROM code
)
SELECT customer_id, code AS customer_country_code, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to
FROM starts
