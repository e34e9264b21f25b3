-- Staging models and marts over the raw tables, shared by the reference queries.
WITH RECURSIVE stg_customers AS (
    SELECT id AS customer_id, name AS customer_name FROM raw_customers
), stg_locations AS (
    SELECT id AS location_id, name AS location_name, tax_rate,
           date_trunc('day', timezone('UTC', opened_at)) AS opened_at
    FROM raw_stores
), stg_orders AS (
    SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
           subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
           CAST(subtotal * 0.01 AS DECIMAL(19, 2)) AS subtotal,
           CAST(tax_paid * 0.01 AS DECIMAL(19, 2)) AS tax_paid,
           CAST(order_total * 0.01 AS DECIMAL(19, 2)) AS order_total,
           date_trunc('day', timezone('UTC', ordered_at)) AS ordered_at
    FROM raw_orders
), stg_order_items AS (
    SELECT id AS order_item_id, order_id, sku AS product_id FROM raw_items
), stg_products AS (
    SELECT sku AS product_id, name AS product_name,
           lower(regexp_extract(type, '[^.]*$')) AS product_type,
           description AS product_description,
           CAST(price * 0.01 AS DECIMAL(19, 2)) AS product_price,
           CASE WHEN lower(regexp_extract(type, '[^.]*$')) = 'jaffle' THEN 1 ELSE 0 END AS is_food_item,
           CASE WHEN lower(regexp_extract(type, '[^.]*$')) = 'beverage' THEN 1 ELSE 0 END AS is_drink_item
    FROM raw_products
), stg_supplies AS (
    SELECT md5(coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(CAST(sku AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS supply_uuid,
           id AS supply_id, sku AS product_id, name AS supply_name,
           CAST(cost * 0.01 AS DECIMAL(19, 2)) AS supply_cost, perishable AS is_perishable_supply
    FROM raw_supplies
), supply_costs AS (
    SELECT product_id, sum(supply_cost) AS supply_cost FROM stg_supplies GROUP BY product_id
), order_items AS (
    SELECT i.order_item_id, i.order_id, i.product_id, o.ordered_at, p.product_name, p.product_price,
           p.is_food_item, p.is_drink_item, s.supply_cost, o.location_id
    FROM stg_order_items i
    LEFT JOIN stg_orders o ON i.order_id = o.order_id
    LEFT JOIN stg_products p ON i.product_id = p.product_id
    LEFT JOIN supply_costs s ON i.product_id = s.product_id
), item_summary AS (
    SELECT order_id, sum(supply_cost) AS order_cost, sum(product_price) AS order_items_subtotal,
           CAST(sum(is_food_item) AS BIGINT) AS count_food_items, CAST(sum(is_drink_item) AS BIGINT) AS count_drink_items,
           count(order_item_id) AS count_order_items,
           sum(CASE WHEN is_food_item = 1 THEN product_price ELSE 0 END) AS subtotal_food_items,
           sum(CASE WHEN is_drink_item = 1 THEN product_price ELSE 0 END) AS subtotal_drink_items
    FROM order_items GROUP BY order_id
), orders_mart AS (
    SELECT o.*, s.order_cost, s.order_items_subtotal, s.count_food_items, s.count_drink_items,
           s.count_order_items, s.count_food_items > 0 AS is_food_order, s.count_drink_items > 0 AS is_drink_order,
           row_number() OVER (PARTITION BY o.customer_id
                              ORDER BY o.ordered_at ASC NULLS LAST, o.order_id ASC NULLS FIRST,
                                       o.order_total_cents ASC NULLS FIRST, o.location_id ASC NULLS FIRST,
                                       o.subtotal_cents ASC NULLS FIRST, o.tax_paid_cents ASC NULLS FIRST)
               AS customer_order_number,
           s.subtotal_food_items, s.subtotal_drink_items
    FROM stg_orders o LEFT JOIN item_summary s ON o.order_id = s.order_id
), customer_ids AS (
    SELECT customer_id, min(customer_name) AS customer_name FROM stg_customers GROUP BY customer_id
), customers_mart AS (
    SELECT c.customer_id, c.customer_name, s.count_lifetime_orders, s.first_ordered_at, s.last_ordered_at,
           s.lifetime_spend_pretax, s.lifetime_tax_paid, s.lifetime_spend,
           CASE WHEN s.count_lifetime_orders > 1 THEN 'returning' ELSE 'new' END AS customer_type
    FROM customer_ids c
    LEFT JOIN (
        SELECT customer_id, count(DISTINCT order_id) AS count_lifetime_orders,
               min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at,
               sum(subtotal) AS lifetime_spend_pretax, sum(tax_paid) AS lifetime_tax_paid,
               sum(order_total) AS lifetime_spend
        FROM stg_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
    ) s ON c.customer_id = s.customer_id
), feed_objects AS (
    SELECT feed_seq, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS doc
    FROM order_feed
), feed_fields AS (
    SELECT feed_seq, doc IS NOT NULL AS is_object,
           doc ->> '$.id' AS id, doc ->> '$.customer' AS customer, doc ->> '$.store_id' AS store_id,
           trim(doc ->> '$.ordered_at') AS ts_text,
           trim(doc ->> '$.subtotal') AS subtotal_text, trim(doc ->> '$.tax_paid') AS tax_paid_text,
           trim(doc ->> '$.order_total') AS order_total_text
    FROM feed_objects
), valid_feed AS (
    SELECT feed_seq, id, customer,
           TRY_CAST(regexp_replace(ts_text, '(Z|\+00:00)$', '') AS TIMESTAMP) AS ordered_at, store_id,
           CAST(subtotal_text AS BIGINT) AS subtotal, CAST(tax_paid_text AS BIGINT) AS tax_paid,
           CAST(order_total_text AS BIGINT) AS order_total
    FROM feed_fields
    WHERE is_object AND coalesce(id, '') <> '' AND coalesce(store_id, '') <> ''
      AND regexp_matches(coalesce(ts_text, ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?$')
      AND TRY_CAST(regexp_replace(ts_text, '(Z|\+00:00)$', '') AS TIMESTAMP) IS NOT NULL
      AND (subtotal_text IS NULL OR regexp_matches(subtotal_text, '^-?\d+$'))
      AND (tax_paid_text IS NULL OR regexp_matches(tax_paid_text, '^-?\d+$'))
      AND (order_total_text IS NULL OR regexp_matches(order_total_text, '^-?\d+$'))
), profile_keys AS (
    SELECT customer_id, customer_name, customer_email, customer_country_code, customer_signup_at,
           md5(coalesce(customer_id, '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(customer_email, '_dbt_utils_surrogate_key_null_')) AS customer_surrogate_key,
           timezone('UTC', extracted_at) AS extracted_at
    FROM customer_profiles
), load_runs AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS k
    FROM (SELECT DISTINCT extracted_at FROM profile_keys)
), load_fold(k, mark, nonempty) AS (
    -- Table state after run k: its latest sign-up date and whether it has rows.
    SELECT 0::BIGINT, NULL::DATE, false
    UNION ALL
    SELECT f.k + 1,
           CASE WHEN NOT f.nonempty THEN r.res
                WHEN r.res IS NULL OR f.mark IS NULL THEN f.mark
                ELSE greatest(f.mark, r.res) END,
           true
    FROM load_fold f,
         LATERAL (
            SELECT max(mn) AS res FROM (
                SELECT p.customer_surrogate_key, min(p.customer_signup_at) AS mn
                FROM profile_keys p JOIN load_runs ON load_runs.extracted_at = p.extracted_at
                WHERE load_runs.k = f.k + 1 AND (NOT f.nonempty OR p.customer_signup_at > f.mark)
                GROUP BY 1)
         ) r
    WHERE f.k < (SELECT max(k) FROM load_runs)
), load_changes AS (
    -- Rows each run keeps: newer than the table before it, earliest per key.
    SELECT customer_id, customer_name, customer_email, customer_country_code, customer_signup_at,
           customer_surrogate_key, extracted_at
    FROM (
        SELECT p.*, row_number() OVER (
                   PARTITION BY p.extracted_at, p.customer_surrogate_key
                   ORDER BY p.customer_signup_at ASC NULLS LAST, p.customer_id ASC NULLS LAST,
                            p.customer_name ASC NULLS LAST, p.customer_email ASC NULLS LAST,
                            p.customer_country_code ASC NULLS LAST, p.customer_signup_at ASC NULLS LAST) AS rn
        FROM profile_keys p
        JOIN load_runs r ON r.extracted_at = p.extracted_at
        JOIN load_fold f ON f.k = r.k - 1
        WHERE NOT f.nonempty OR p.customer_signup_at > f.mark
    ) WHERE rn = 1
), load_history AS (
    SELECT customer_id, customer_name, customer_email, customer_country_code, customer_signup_at,
           customer_surrogate_key, extracted_at AS valid_from,
           lead(extracted_at) OVER (PARTITION BY customer_surrogate_key ORDER BY extracted_at) AS valid_to
    FROM (
        SELECT *, lag(customer_signup_at) OVER w AS prev, row_number() OVER w AS n
        FROM load_changes WINDOW w AS (PARTITION BY customer_surrogate_key ORDER BY extracted_at)
    ) WHERE n = 1 OR prev IS DISTINCT FROM customer_signup_at
), spine AS (
    SELECT CAST(range AS DATE) AS date_day
    FROM range((SELECT min(CAST(timezone('UTC', ordered_at) AS DATE)) FROM raw_orders),
               (SELECT max(CAST(timezone('UTC', ordered_at) AS DATE)) FROM raw_orders) + INTERVAL 1 DAY,
               INTERVAL 1 DAY)
)
