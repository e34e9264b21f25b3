SELECT * FROM stg_products WHERE product_id IS NULL
