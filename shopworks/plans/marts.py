"""Dimensional marts built from the staging models.

Every rollup is aggregated *before* it is joined, so no join fans out: supply
costs per product, item totals per order and order totals per customer.  The
joins to small dimensions (products, supply totals, stores) are left to
Spark's size-checked broadcast: the planner broadcasts a side only when its
statistics, or its measured size under adaptive execution, are below the
broadcast threshold, and shuffles it otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopworks.functions.money import MONEY
from shopworks.operators.ranking import first_per_key, sequence_number



def _zero():
    """Zero dollars, typed like prices so sums keep their decimal type."""
    return F.lit(0).cast(MONEY)

ITEM_MART_COLUMNS = [
    "order_item_id",
    "order_id",
    "product_id",
    "ordered_at",
    "product_name",
    "product_price",
    "is_food_item",
    "is_drink_item",
    "supply_cost",
]

CUSTOMER_MART_COLUMNS = [
    "customer_id",
    "customer_name",
    "count_lifetime_orders",
    "first_ordered_at",
    "last_ordered_at",
    "lifetime_spend_pretax",
    "lifetime_tax_paid",
    "lifetime_spend",
    "customer_type",
]


# A sum of money keeps the width of one sum of decimal(19,2): decimal(29,2).
SUM_MONEY = "decimal(29,2)"

# Order ids are uuid-like; two leading characters split a customer's day into up to 256 cells.
ORDER_ID_PREFIX = 2
ORDER_NUMBER = "customer_order_number"


def supply_cost_per_product(stg_supplies: DataFrame) -> DataFrame:
    """Total supply cost of each product; every supply row counts."""
    return stg_supplies.groupBy("product_id").agg(F.sum("supply_cost").alias("supply_cost"))


def order_items_with_location(
    stg_order_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame, stg_supplies: DataFrame
) -> DataFrame:
    """The item mart plus the location of the item's order (used by shop filters)."""
    products = stg_products.select(
        "product_id", "product_name", "product_price", "is_food_item", "is_drink_item"
    )
    costs = supply_cost_per_product(stg_supplies)
    orders = stg_orders.select("order_id", "ordered_at", "location_id")
    # The large order join first, so that only keys are shuffled; the dimensions are broadcast when small.
    items = stg_order_items.join(orders, "order_id", "left")
    return items.join(products, "product_id", "left").join(costs, "product_id", "left").select(
        *ITEM_MART_COLUMNS, "location_id"
    )


def mart_order_items(
    stg_order_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame, stg_supplies: DataFrame
) -> DataFrame:
    """Each item with its order day, product attributes and product supply cost.

    Items without a matching order or product keep NULLs; repeated rows on
    any side multiply, as a left join does.
    """
    return order_items_with_location(stg_order_items, stg_orders, stg_products, stg_supplies).select(
        *ITEM_MART_COLUMNS
    )


def order_item_summary(order_items: DataFrame) -> DataFrame:
    """Per order: supply cost, item subtotal, food, drink and item counts, food and drink subtotals.

    Columns a caller does not select are pruned from the aggregate by Spark.
    """
    return order_items.groupBy("order_id").agg(
        F.sum("supply_cost").cast(SUM_MONEY).alias("order_cost"),
        F.sum("product_price").alias("order_items_subtotal"),
        F.sum("is_food_item").cast("bigint").alias("count_food_items"),
        F.sum("is_drink_item").cast("bigint").alias("count_drink_items"),
        F.count("order_item_id").alias("count_order_items"),
        F.sum(F.when(F.col("is_food_item") == 1, F.col("product_price")).otherwise(_zero())).alias("subtotal_food_items"),
        F.sum(F.when(F.col("is_drink_item") == 1, F.col("product_price")).otherwise(_zero())).alias("subtotal_drink_items"),
    )


def orders_with_items(stg_orders: DataFrame, order_items: DataFrame, subtotals: bool = False) -> DataFrame:
    """Staged orders with item rollups and food/drink flags (NULL for an order without items).

    With ``subtotals`` the food and drink item subtotals are added too.
    """
    summary = order_item_summary(order_items)
    extra = ["subtotal_food_items", "subtotal_drink_items"] if subtotals else []
    return stg_orders.join(summary, "order_id", "left").select(
        *stg_orders.columns,
        "order_cost",
        "order_items_subtotal",
        "count_food_items",
        "count_drink_items",
        "count_order_items",
        (F.col("count_food_items") > 0).alias("is_food_order"),
        (F.col("count_drink_items") > 0).alias("is_drink_order"),
        *extra,
    )


def number_customer_orders(orders: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add ``customer_order_number``: a customer's orders counted from 1 by order day
    (NULL last), then order id, then total (NULL customers form one group).

    It is computed with the skew-safe ``sequence_number``, cut into cells by
    day and order-id prefix, so that a house account holding a large share of
    orders does not land on one task.  ``counted`` may hold the same orders of
    these customers in a form that is cheaper to read.
    """
    return sequence_number(
        orders,
        ["customer_id"],
        [("ordered_at", "asc_nulls_last"), ("order_id", "asc"), ("order_total_cents", "asc")],
        name=ORDER_NUMBER,
        buckets=[("ordered_at", None), ("order_id", ORDER_ID_PREFIX)],
        counted=counted,
    )


def mart_orders(stg_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders with item rollups, food/drink flags and the customer's order number.

    The orders are numbered before the rollups make them wider.
    """
    numbered = orders_with_items(number_customer_orders(stg_orders), order_items)
    return numbered.select(*[c for c in numbered.columns if c != ORDER_NUMBER], ORDER_NUMBER)


def customer_order_summary(stg_orders: DataFrame, cutoff: _dt.datetime | str | None = None) -> DataFrame:
    """Per customer: distinct orders, first and last order day, and spend sums.

    With ``cutoff`` only orders placed on days before the cutoff's day count
    (staged order times are days; NULL times are then excluded), which for a
    midnight cutoff is every order strictly before it.  The distinct count is
    planned by Spark on (customer, order), so a single busy customer is spread
    over many tasks.
    """
    orders = stg_orders.where(F.col("customer_id").isNotNull())
    if cutoff is not None:
        orders = orders.where(F.col("ordered_at") < F.date_trunc("day", F.lit(cutoff).cast("timestamp")))
    return orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("count_lifetime_orders"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
        F.sum("subtotal").alias("lifetime_spend_pretax"),
        F.sum("tax_paid").alias("lifetime_tax_paid"),
        F.sum("order_total").alias("lifetime_spend"),
    )


def mart_customers(
    customers: DataFrame, stg_orders: DataFrame, cutoff: _dt.datetime | str | None = None
) -> DataFrame:
    """Customers with lifetime order count, first/last order, spend and type.

    ``customers`` has one row per ``customer_id`` and any further columns,
    which are kept.  ``customer_type`` is 'returning' above one distinct
    order and 'new' otherwise, including customers without orders (whose
    rollups are NULL).  Ids are matched as exact text.
    """
    summary = customer_order_summary(stg_orders, cutoff)
    joined = customers.join(summary, "customer_id", "left")
    return joined.select(
        *customers.columns,
        "count_lifetime_orders",
        "first_ordered_at",
        "last_ordered_at",
        "lifetime_spend_pretax",
        "lifetime_tax_paid",
        "lifetime_spend",
        F.when(F.col("count_lifetime_orders") > 1, F.lit("returning")).otherwise(F.lit("new")).alias("customer_type"),
    )


def distinct_customers(stg_customers: DataFrame) -> DataFrame:
    """One row per customer id (repeated rows collapse; the smallest name wins)."""
    return first_per_key(stg_customers, ["customer_id"], [("customer_name", "asc_nulls_last")])


def mart_locations(stg_locations: DataFrame) -> DataFrame:
    """The location dimension, unchanged from staging."""
    return stg_locations


def mart_products(stg_products: DataFrame) -> DataFrame:
    """The product dimension, unchanged from staging."""
    return stg_products


def mart_supplies(stg_supplies: DataFrame) -> DataFrame:
    """The supply dimension, unchanged from staging."""
    return stg_supplies


def first_order_flag(orders: DataFrame) -> DataFrame:
    """Add ``is_first_order``: whether ``number_customer_orders`` would give the row number 1.

    The id of each customer's first order is an aggregate, so no customer's orders are sorted.  It is matched
    on the order id, by which the orders are dealt already; of repeated rows of one order the first counts.
    """
    day = F.struct(F.col("ordered_at").isNull().alias("undated"), "ordered_at", "order_id")
    first = orders.groupBy("customer_id").agg(F.min(day).alias("first")).select(
        F.col("first.order_id").alias("_first_id"), F.col("customer_id").alias("_customer"), F.lit(True).alias("_first")
    )
    match = F.col("order_id").eqNullSafe(F.col("_first_id")) & F.col("customer_id").eqNullSafe(F.col("_customer"))
    repeats = Window.partitionBy("order_id", "customer_id").orderBy(F.col("ordered_at").asc_nulls_last(), "order_total_cents")
    flag = F.col("_first").isNotNull() & (F.row_number().over(repeats) == 1)
    return orders.join(first, match, "left").select(*[orders[c] for c in orders.columns], flag.alias("is_first_order"))


def order_details(orders_with_subtotals: DataFrame, stg_locations: DataFrame) -> DataFrame:
    """Order columns the order mart leaves out: item count, food and drink
    subtotals, location name and whether it is the customer's first order.

    ``orders_with_subtotals`` comes from ``orders_with_items(..., subtotals=True)``.
    """
    names = stg_locations.groupBy("location_id").agg(F.min("location_name").alias("location_name"))  # a shop may be listed twice
    joined = first_order_flag(orders_with_subtotals).join(names, "location_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        F.col("count_order_items").alias("count_items"),
        "subtotal_food_items",
        "subtotal_drink_items",
        "location_name",
        "is_first_order",
    )
