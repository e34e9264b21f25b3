, int_customer_keys AS (
    SELECT DISTINCT md5(coalesce(customer_id, '_dbt_utils_surrogate_key_null_') || '-' ||
                        ('customer.' || substr(md5(coalesce(customer_id, '')), 1, 12) || '@example.com'))
           AS customer_surrogate_key
    FROM stg_customers
), results AS (
    SELECT 'not_null_stg_customers_customer_id' AS test_name, 'stg_customers' AS model, 'not_null' AS kind,
           (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL) AS failures
    UNION ALL
    SELECT 'unique_stg_customers_customer_id' AS test_name, 'stg_customers' AS model, 'unique' AS kind,
           (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'not_null_stg_locations_location_id' AS test_name, 'stg_locations' AS model, 'not_null' AS kind,
           (SELECT count(*) FROM stg_locations WHERE location_id IS NULL) AS failures
    UNION ALL
    SELECT 'unique_stg_locations_location_id' AS test_name, 'stg_locations' AS model, 'unique' AS kind,
           (SELECT count(*) FROM (SELECT location_id FROM stg_locations WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'not_null_stg_orders_order_id' AS test_name, 'stg_orders' AS model, 'not_null' AS kind,
           (SELECT count(*) FROM stg_orders WHERE order_id IS NULL) AS failures
    UNION ALL
    SELECT 'unique_stg_orders_order_id' AS test_name, 'stg_orders' AS model, 'unique' AS kind,
           (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'expression_is_true_stg_orders_order_total_minus_tax_paid_equals_subtotal' AS test_name, 'stg_orders' AS model, 'expression_is_true' AS kind,
           (SELECT count(*) FROM stg_orders WHERE NOT (order_total - tax_paid = subtotal)) AS failures
    UNION ALL
    SELECT 'not_null_stg_order_items_order_item_id' AS test_name, 'stg_order_items' AS model, 'not_null' AS kind,
           (SELECT count(*) FROM stg_order_items WHERE order_item_id IS NULL) AS failures
    UNION ALL
    SELECT 'not_null_stg_order_items_order_id' AS test_name, 'stg_order_items' AS model, 'not_null' AS kind,
           (SELECT count(*) FROM stg_order_items WHERE order_id IS NULL) AS failures
    UNION ALL
    SELECT 'unique_stg_order_items_order_item_id' AS test_name, 'stg_order_items' AS model, 'unique' AS kind,
           (SELECT count(*) FROM (SELECT order_item_id FROM stg_order_items WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'relationships_stg_order_items_order_id__order_id__stg_orders' AS test_name, 'stg_order_items' AS model, 'relationships' AS kind,
           (SELECT count(*) FROM stg_order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders p WHERE p.order_id = c.order_id)) AS failures
    UNION ALL
    SELECT 'not_null_stg_products_product_id' AS test_name, 'stg_products' AS model, 'not_null' AS kind,
           (SELECT count(*) FROM stg_products WHERE product_id IS NULL) AS failures
    UNION ALL
    SELECT 'unique_stg_products_product_id' AS test_name, 'stg_products' AS model, 'unique' AS kind,
           (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'not_null_stg_supplies_supply_uuid' AS test_name, 'stg_supplies' AS model, 'not_null' AS kind,
           (SELECT count(*) FROM stg_supplies WHERE supply_uuid IS NULL) AS failures
    UNION ALL
    SELECT 'unique_stg_supplies_supply_uuid' AS test_name, 'stg_supplies' AS model, 'unique' AS kind,
           (SELECT count(*) FROM (SELECT supply_uuid FROM stg_supplies WHERE supply_uuid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'not_null_int_customers_customer_surrogate_key' AS test_name, 'int_customers' AS model, 'not_null' AS kind,
           (SELECT count(*) FROM int_customer_keys WHERE customer_surrogate_key IS NULL) AS failures
    UNION ALL
    SELECT 'unique_int_customers_customer_surrogate_key' AS test_name, 'int_customers' AS model, 'unique' AS kind,
           (SELECT count(*) FROM (SELECT customer_surrogate_key FROM int_customer_keys WHERE customer_surrogate_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'not_null_order_items_order_item_id' AS test_name, 'order_items' AS model, 'not_null' AS kind,
           (SELECT count(*) FROM order_items WHERE order_item_id IS NULL) AS failures
    UNION ALL
    SELECT 'unique_order_items_order_item_id' AS test_name, 'order_items' AS model, 'unique' AS kind,
           (SELECT count(*) FROM (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'relationships_order_items_order_id__order_id__orders' AS test_name, 'order_items' AS model, 'relationships' AS kind,
           (SELECT count(*) FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_mart p WHERE p.order_id = c.order_id)) AS failures
    UNION ALL
    SELECT 'not_null_orders_order_id' AS test_name, 'orders' AS model, 'not_null' AS kind,
           (SELECT count(*) FROM orders_mart WHERE order_id IS NULL) AS failures
    UNION ALL
    SELECT 'unique_orders_order_id' AS test_name, 'orders' AS model, 'unique' AS kind,
           (SELECT count(*) FROM (SELECT order_id FROM orders_mart WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'relationships_orders_customer_id__customer_id__stg_customers' AS test_name, 'orders' AS model, 'relationships' AS kind,
           (SELECT count(*) FROM orders_mart c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.customer_id = c.customer_id)) AS failures
    UNION ALL
    SELECT 'expression_is_true_orders_order_items_subtotal_equals_subtotal' AS test_name, 'orders' AS model, 'expression_is_true' AS kind,
           (SELECT count(*) FROM orders_mart WHERE NOT (order_items_subtotal = subtotal)) AS failures
    UNION ALL
    SELECT 'expression_is_true_orders_order_total_equals_subtotal_plus_tax_paid' AS test_name, 'orders' AS model, 'expression_is_true' AS kind,
           (SELECT count(*) FROM orders_mart WHERE NOT (order_total = subtotal + tax_paid)) AS failures
    UNION ALL
    SELECT 'not_null_customers_customer_id' AS test_name, 'customers' AS model, 'not_null' AS kind,
           (SELECT count(*) FROM customers_mart WHERE customer_id IS NULL) AS failures
    UNION ALL
    SELECT 'unique_customers_customer_id' AS test_name, 'customers' AS model, 'unique' AS kind,
           (SELECT count(*) FROM (SELECT customer_id FROM customers_mart WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'accepted_values_customers_customer_type' AS test_name, 'customers' AS model, 'accepted_values' AS kind,
           (SELECT count(DISTINCT customer_type) FROM customers_mart WHERE customer_type IS NOT NULL AND customer_type NOT IN ('new', 'returning')) AS failures
)
SELECT test_name, model, kind, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM results
