SELECT product_type, count(*) AS n FROM stg_products
WHERE product_type IS NOT NULL AND product_type NOT IN ('jaffle', 'beverage') GROUP BY 1
