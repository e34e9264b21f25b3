-- Four metrics of drink orders by shop name, customer type and month, from order rows and item rows.
, shop_names AS (
    SELECT location_id, min(location_name) AS location_name FROM stg_locations GROUP BY location_id
), order_rows AS (
    SELECT o.*, l.location_name, c.customer_type, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month
    FROM orders_mart o
    LEFT JOIN shop_names l ON l.location_id = o.location_id
    LEFT JOIN customers_mart c ON c.customer_id = o.customer_id
    WHERE o.is_drink_order
), from_orders AS (
    SELECT location_name, customer_type, month, count(*) AS orders,
           nullif(count(*) FILTER (is_food_order), 0) AS food_orders, count(DISTINCT customer_id) AS customers_with_orders
    FROM order_rows GROUP BY ALL
), from_items AS (
    SELECT o.location_name, o.customer_type, o.month, coalesce(sum(p.product_price), 0) AS revenue
    FROM stg_order_items i JOIN order_rows o ON o.order_id = i.order_id
    LEFT JOIN stg_products p ON p.product_id = i.product_id
    GROUP BY ALL
)
SELECT coalesce(o.location_name, i.location_name) AS location_name, coalesce(o.customer_type, i.customer_type) AS customer_type,
       coalesce(o.month, i.month) AS metric_time__month, orders, food_orders, revenue, customers_with_orders
FROM from_orders o
FULL JOIN from_items i ON o.location_name IS NOT DISTINCT FROM i.location_name
    AND o.customer_type IS NOT DISTINCT FROM i.customer_type AND o.month IS NOT DISTINCT FROM i.month
