"""Bring stored orders and marts up to date with newly delivered orders.

Only what a delivery can change is computed again: the orders of the customers whose orders changed (their
order numbers shift) and these customers' totals.  All other rows are taken over from the stored marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.operators.ranking import first_per_key
from shopworks.plans import marts

SEQUENCE = "feed_seq"


def apply_deliveries(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders with each delivered id replaced by its delivery with the greatest ``feed_seq``.

    ``orders`` carries ``feed_seq`` too, NULL for rows that came with a bulk load.  A delivery older than the
    stored one changes nothing, so neither the order of the batches nor a repeated batch matters.
    """
    delivered = orders.where(F.col(SEQUENCE).isNotNull()).unionByName(deliveries)
    latest = first_per_key(delivered, ["id"], [(SEQUENCE, "desc")])
    return orders.join(latest.select("id"), "id", "left_anti").unionByName(latest)


def delivered_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """The orders that were delivered between two states of the orders."""
    seen = before.where(F.col(SEQUENCE).isNotNull()).select("id", SEQUENCE)
    return after.where(F.col(SEQUENCE).isNotNull()).join(seen, ["id", SEQUENCE], "left_anti").select(*after.columns)


def changed_customers(before: DataFrame, delivered: DataFrame) -> DataFrame:
    """Customers (NULL included) who gain an order by the delivered ones or had one that they replace."""
    replaced = before.select("id", "customer").join(delivered.select("id"), "id", "left_semi")
    return delivered.select("customer").union(replaced.select("customer")).distinct()


def _of(df: DataFrame, column: str, customers: DataFrame, how: str) -> DataFrame:
    """Rows whose customer is (``left_semi``) or is not (``left_anti``) listed; NULL is a customer like others."""
    return df.join(customers, df[column].eqNullSafe(customers["customer"]), how)


def orders_of_customers(stg_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """What ``refresh_orders`` and ``refresh_customers`` read of the staged orders: those of the given customers."""
    columns = ["order_id", "customer_id", "ordered_at", "subtotal", "tax_paid", "order_total"]
    return _of(stg_orders.select(*columns), "customer_id", customers, "left_semi")


def refresh_orders(
    stored: DataFrame, stg_orders: DataFrame, delivered: DataFrame, stg_order_items: DataFrame,
    stg_products: DataFrame, stg_supplies: DataFrame, customers: DataFrame,
) -> DataFrame:
    """The order mart with the staged ``delivered`` orders in place and the orders of the given customers numbered again.

    Only delivered orders get their item totals anew; those of all others are taken over.  ``stg_orders`` are all
    orders of these customers as they are now.
    """
    ids = delivered.select("order_id")
    # Items are only counted, so their long ids stay out of the shuffle.
    counted = stg_order_items.withColumn("order_item_id", F.when(F.col("order_item_id").isNotNull(), F.lit("")))
    items = marts.mart_order_items(counted.join(ids, "order_id", "left_semi"), delivered, stg_products, stg_supplies)
    # The old number stays in the rows until the end, so that both parts of the mart read the same shuffle.
    old = stored.withColumnRenamed(marts.ORDER_NUMBER, "_old_number")
    own = _of(old, "customer_id", customers, "left_semi").join(ids, "order_id", "left_anti")
    new = marts.orders_with_items(delivered, items).withColumn("_old_number", F.lit(None).cast("bigint"))
    numbered = marts.number_customer_orders(own.unionByName(new), stg_orders)
    others = _of(stored, "customer_id", customers, "left_anti")
    return others.unionByName(numbered.select(*stored.columns))


def refresh_customers(stored: DataFrame, stg_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer mart with the totals of the given customers computed again from all of their staged orders."""
    totals = [c for c in marts.CUSTOMER_MART_COLUMNS if c not in ("customer_id", "customer_name")]
    own = _of(stored, "customer_id", customers, "left_semi").drop(*totals)
    rebuilt = marts.mart_customers(own, stg_orders)
    return _of(stored, "customer_id", customers, "left_anti").unionByName(rebuilt)
