SELECT * FROM stg_orders WHERE NOT (order_total - tax_paid = subtotal)
