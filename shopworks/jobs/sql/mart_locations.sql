SELECT * FROM stg_locations
