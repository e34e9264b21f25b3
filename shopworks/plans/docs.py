"""Descriptions stored with the marts (table comments and column comments)."""

MART_DOCS: dict[str, tuple[str, dict[str, str]]] = {
    "order_items": (
        "One row per unit sold, with its order day, product attributes and the product's total supply cost.",
        {
            "order_item_id": "Id of the unit sold.",
            "order_id": "Order the unit belongs to.",
            "product_id": "SKU of the product sold.",
            "ordered_at": "Day of the order (midnight UTC).",
            "product_price": "Price of the product in dollars.",
            "supply_cost": "Sum of the costs of the supplies the product uses, in dollars.",
        },
    ),
    "orders": (
        "One row per landed order, with item rollups, food and drink flags and the customer's order number.",
        {
            "order_id": "Order id from the point-of-sale system.",
            "order_total": "Amount paid in dollars, tax included.",
            "order_cost": "Supply cost of the order's items.",
            "count_order_items": "Units in the order; NULL for an order without items.",
            "customer_order_number": "Position of the order among the customer's orders, from 1.",
        },
    ),
    "customers": (
        "One row per customer with lifetime order count, first and last order day, spend and type.",
        {
            "customer_id": "Customer id from the point-of-sale system.",
            "count_lifetime_orders": "Distinct orders placed; NULL without orders.",
            "lifetime_spend": "Sum of order totals in dollars, tax included.",
            "customer_type": "'returning' above one order, otherwise 'new'.",
        },
    ),
    "locations": (
        "One row per shop as received; opening time truncated to the day.",
        {"location_id": "Shop id.", "tax_rate": "Sales tax rate as a fraction."},
    ),
    "products": (
        "One row per product as received, with normalized type, price in dollars and food and drink flags.",
        {"product_id": "SKU.", "is_food_item": "1 for food, else 0.", "is_drink_item": "1 for drinks, else 0."},
    ),
    "supplies": (
        "One row per supply and SKU that uses it, with a hashed key of the pair and cost in dollars.",
        {"supply_uuid": "MD5 of supply id and SKU.", "supply_cost": "Cost of the supply in dollars."},
    ),
    "time_spine": ("One row per calendar day from the first to the last order day.", {"date_day": "A calendar day."}),
}
