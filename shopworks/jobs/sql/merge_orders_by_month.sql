, latest_feed AS (
    SELECT * FROM valid_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) = 1
), changes AS (
    SELECT CAST(date_trunc('month', timezone('UTC', ordered_at)) AS DATE) AS ordered_month, 1 AS before,
           CAST(id IN (SELECT id FROM latest_feed) AS INTEGER) AS replaced, 0 AS added
    FROM raw_orders
    UNION ALL
    SELECT CAST(date_trunc('month', ordered_at) AS DATE), 0, 0, 1 FROM latest_feed
)
SELECT ordered_month, sum(before) AS rows_before, sum(replaced) AS rows_replaced, sum(added) AS rows_added,
       sum(before) - sum(replaced) + sum(added) AS rows_after
FROM changes GROUP BY ordered_month
