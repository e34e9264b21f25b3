-- Orders that contain both of two products, and orders that contain each of them.
, bought AS (
    SELECT DISTINCT order_id, sku FROM raw_items WHERE sku IS NOT NULL
), per_product AS (
    SELECT sku, count(*) AS n FROM bought GROUP BY sku
)
SELECT a.sku AS product_id_a, b.sku AS product_id_b, count(*) AS orders_together,
       any_value(pa.n) AS orders_with_a, any_value(pb.n) AS orders_with_b
FROM bought a
JOIN bought b ON a.order_id = b.order_id AND a.sku < b.sku
JOIN per_product pa ON pa.sku = a.sku
JOIN per_product pb ON pb.sku = b.sku
GROUP BY a.sku, b.sku
