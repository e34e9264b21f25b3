SELECT * FROM stg_products
