, t AS (SELECT id, store_id, ordered_at, timezone('UTC', ordered_at) AS u FROM raw_orders)
SELECT t.id, t.store_id, t.u AS ordered_at,
       CAST(CAST(t.u AS DATE) - CAST(timezone('UTC', s.opened_at) AS DATE) AS INTEGER) AS days_since_open,
       t.ordered_at >= s.opened_at AS has_opened,
       CASE WHEN t.u IS NULL THEN NULL
            WHEN isodow(t.u) >= 6 THEN hour(t.u) * 60 + minute(t.u) >= 480 AND hour(t.u) * 60 + minute(t.u) < 900
            ELSE hour(t.u) * 60 + minute(t.u) >= 420 AND hour(t.u) * 60 + minute(t.u) < 1200 END AS in_hours
FROM t LEFT JOIN (SELECT id, min(opened_at) AS opened_at FROM raw_stores GROUP BY id) s ON t.store_id = s.id
