, prices AS (SELECT sku, max(price) AS price FROM raw_products WHERE sku IS NOT NULL GROUP BY sku)
, subtotals AS (SELECT i.order_id, sum(coalesce(p.price, 0)) AS s FROM raw_items i LEFT JOIN prices p ON i.sku = p.sku GROUP BY 1)
, ids AS (SELECT id, min(store_id) AS store_id FROM raw_orders GROUP BY id)
, rates AS (SELECT id, max(tax_rate) AS tax_rate FROM raw_stores GROUP BY id)
, priced AS (
    SELECT ids.id, CAST(coalesce(subtotals.s, 0) AS BIGINT) AS subtotal,
           CAST(trunc(CAST(coalesce(subtotals.s, 0) AS DECIMAL(20, 0)) * CAST(rates.tax_rate AS DECIMAL(12, 4))) AS BIGINT) AS tax_paid
    FROM ids LEFT JOIN subtotals ON subtotals.order_id = ids.id LEFT JOIN rates ON rates.id = ids.store_id
)
SELECT id, subtotal, tax_paid, subtotal + tax_paid AS order_total FROM priced
