SELECT * FROM stg_supplies
