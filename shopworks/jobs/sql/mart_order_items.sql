SELECT order_item_id, order_id, product_id, ordered_at, product_name, product_price, is_food_item,
       is_drink_item, supply_cost
FROM order_items
