, m AS (
    SELECT 'orders' AS source, max(ordered_at) AS max_loaded_at FROM raw_orders
    UNION ALL
    SELECT 'stores' AS source, max(opened_at) AS max_loaded_at FROM raw_stores
)
SELECT source, timezone('UTC', max_loaded_at) AS max_loaded_at,
       CAST(floor(epoch(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch(max_loaded_at)) AS BIGINT) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN epoch(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch(max_loaded_at) > 86400 THEN 'warn'
            ELSE 'pass' END AS status
FROM m
