"""Landing rules of the point-of-sale data.

These are the table-level rules of the order system: how an order is priced
from its items, how baskets and bills of materials are flattened, which
customers purchased, and the calendar and opening-hours attributes of an
order.  All of them are joins, aggregates and projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.functions.calendar import DEFAULT_HOURS, calendar_attributes as _calendar, within_hours

# Tax rates are applied with four decimal places.
RATE_TYPE = "decimal(12,4)"


def price_orders(orders: DataFrame, items: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Subtotal, tax and total of each order id from its items.

    subtotal = sum of the item prices (a missing product or price adds 0; an
    order without items has 0).  tax_paid = subtotal times the store's rate,
    exact in decimal and truncated toward zero to whole cents; NULL when the
    store or its rate is unknown.  order_total = subtotal + tax_paid.  Rows
    repeated for an id collapse; the smallest store id wins.
    """
    prices = products.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.max("price").alias("price"))
    item_prices = items.join(prices, "sku", "left").groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("price"), F.lit(0))).alias("items_subtotal")
    )
    ids = orders.groupBy("id").agg(F.min("store_id").alias("store_id"))
    rates = stores.groupBy(F.col("id").alias("store_id")).agg(F.max("tax_rate").alias("tax_rate"))
    priced = (
        ids.join(item_prices, ids["id"] == item_prices["order_id"], "left")
        .join(rates, "store_id", "left")
        .select("id", F.coalesce(F.col("items_subtotal"), F.lit(0)).cast("bigint").alias("subtotal"), "tax_rate")
    )
    tax = (F.col("subtotal").cast("decimal(20,0)") * F.col("tax_rate").cast(RATE_TYPE)).cast("bigint")
    return priced.select(
        "id", "subtotal", tax.alias("tax_paid"), (F.col("subtotal") + tax).alias("order_total")
    )


def flatten_order_items(baskets: DataFrame, list_col: str = "items", key: str = "order_id") -> DataFrame:
    """One row per element of each order's basket list: (order_id, position, sku).

    Repeats are kept; positions start at 0; an empty list gives no rows.
    """
    return baskets.select(key, F.posexplode(list_col).alias("position", "sku"))


def expand_supply_skus(supplies: DataFrame, list_col: str = "skus") -> DataFrame:
    """Bill of materials: one row per supply and SKU in its list."""
    keep = [c for c in supplies.columns if c != list_col]
    return supplies.select(*keep, F.explode(list_col).alias("sku"))


def purchasing_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct customer rows whose id is the customer of at least one order.

    Order customers are reduced to distinct ids before the semi join, so a
    customer with many orders costs one row.
    """
    buyers = orders.where(F.col("customer").isNotNull()).select(F.col("customer").alias("id")).distinct()
    return customers.distinct().join(buyers, "id", "left_semi")


def calendar_attributes(orders: DataFrame) -> DataFrame:
    """Weekday (Monday 0), weekend flag, minute of day and season of each order."""
    attrs = _calendar("ordered_at")
    return orders.select("id", "ordered_at", *[c.alias(n) for n, c in attrs.items()])


def trading_status(orders: DataFrame, stores: DataFrame, hours: dict | None = None) -> DataFrame:
    """Days since the shop opened, whether it had opened, and whether the order was within hours."""
    shops = stores.groupBy(F.col("id").alias("store_id")).agg(F.min("opened_at").alias("opened_at"))  # a shop may be listed twice
    joined = orders.select("id", "store_id", "ordered_at").join(shops, "store_id", "left")
    return joined.select(
        "id",
        "store_id",
        "ordered_at",
        F.datediff(F.to_date("ordered_at"), F.to_date("opened_at")).cast("int").alias("days_since_open"),
        (F.col("ordered_at") >= F.col("opened_at")).alias("has_opened"),
        within_hours("ordered_at", hours or DEFAULT_HOURS).alias("in_hours"),
    )
