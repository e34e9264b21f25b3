-- Every order mart row with the names of the tests it fails.
SELECT order_id, customer_id, ordered_at, subtotal, tax_paid, order_total, order_items_subtotal,
       nullif(concat_ws(', ',
           CASE WHEN order_id IS NULL THEN 'not_null' END,
           CASE WHEN order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) > 1 THEN 'unique' END,
           CASE WHEN customer_id IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = customer_id) THEN 'relationships' END,
           CASE WHEN order_items_subtotal <> subtotal THEN 'items_subtotal' END,
           CASE WHEN order_total <> subtotal + tax_paid THEN 'total' END), '') AS failed_tests
FROM orders_mart
