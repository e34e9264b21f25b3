SELECT o.order_id, o.customer_id, o.count_order_items AS count_items, o.subtotal_food_items, o.subtotal_drink_items,
       l.location_name, o.customer_order_number = 1 AS is_first_order
FROM orders_mart o LEFT JOIN (SELECT location_id, min(location_name) AS location_name FROM stg_locations GROUP BY 1) l ON o.location_id = l.location_id
