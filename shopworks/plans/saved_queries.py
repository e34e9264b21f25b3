"""Stored results of the saved queries, kept up to date by signed changes.

A result is stored as sums per group.  When orders arrive, only the orders that they replace, and those of
customers whose type or first day changes with them, are looked at: what they added to the sums before is
subtracted, what they add now is added.  The changes of one refresh are small new files; no stored file is
written again, and a group whose count falls to zero is gone.  After ``FOLD_AFTER`` refreshes the sums are
folded into one set of files, so that reading a result stays cheap.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.functions.calendar import metric_time
from shopworks.operators.joins import hot_keys, salted_join
from shopworks.operators.metrics import DAY, time_column
from shopworks.operators.ranking import first_per_key
from shopworks.plans import marts
from shopworks.plans.models import RetailModels
from shopworks.plans.refresh import SEQUENCE, apply_deliveries
from shopworks.plans.retail_metrics import LARGE_ORDER_DOLLARS, SUM_MONEY
from shopworks.plans.staging import stg_orders
from shopworks.session import materialize, run_concurrently

WEEK = time_column("week")
FOLD_AFTER = 20
ROWS = "_rows"

#: Per stored result: the columns it is grouped by and its sums.  ``_rows`` counts the facts of a group.
RESULTS = {
    "order_metrics": (
        {"order_id": "string", DAY: "date", "customer_name": "string", "customer_type": "string", "first_ordered_day": "date"},
        {ROWS: "bigint", "order_total": SUM_MONEY, "known_totals": "bigint", "large_order": "bigint", "food_orders": "bigint"},
    ),
    "new_customer_orders": ({"customer_name": "string", DAY: "date"}, {ROWS: "bigint"}),
    "weekly_revenue": ({WEEK: "date"}, {ROWS: "bigint", "revenue": SUM_MONEY}),
}
MANIFEST = "number bigint, folder string, whole boolean"


def summed(facts: DataFrame, result: str) -> DataFrame:
    """Facts, or stored sums, added up per group of a result; groups that come to nothing are left out."""
    groups, sums = RESULTS[result]
    totals = facts.groupBy(*groups).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()])
    return totals.where(" OR ".join(f"{c} <> 0" for c in sums))


def signed_change(before: DataFrame, after: DataFrame, result: str) -> DataFrame:
    """What to add to a result's sums when the facts ``before`` are replaced by the facts ``after``."""
    groups, sums = RESULTS[result]
    taken = before.select(*groups, *[(-F.col(c)).alias(c) for c in sums])
    return summed(after.select(*groups, *sums).unionByName(taken), result)


def order_facts(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged orders as facts of ``order_metrics``; ``items`` are these orders' items with ``is_food_item``.

    ``customers`` has one row per customer with ``customer_name``, ``customer_type``, ``first_ordered_day`` and
    ``count_lifetime_orders``, by which the orders of very busy customers are spread over many tasks.
    """
    attributes = customers.select("customer_id", "customer_name", "customer_type", "first_ordered_day")
    hot = hot_keys(customers, "customer_id", "count_lifetime_orders")
    food = items.where("is_food_item = 1").select("order_id").distinct().withColumn("is_food_order", F.lit(True))
    # The join by order comes last, as the sums per order then need no further shuffle.
    joined = salted_join(orders, attributes, "customer_id", hot, ["order_id"]).join(food, "order_id", "left")

    def flag(condition):
        return F.coalesce(condition, F.lit(False)).cast("bigint")

    return joined.select(
        "order_id", metric_time("ordered_at").alias(DAY), "customer_name", "customer_type", "first_ordered_day",
        F.lit(1).cast("bigint").alias(ROWS),
        F.coalesce("order_total", F.lit(0)).cast(SUM_MONEY).alias("order_total"),
        flag(F.col("order_total").isNotNull()).alias("known_totals"),
        flag(F.col("order_total") >= LARGE_ORDER_DOLLARS).alias("large_order"),
        flag(F.col("is_food_order")).alias("food_orders"),
    )


def item_facts(items: DataFrame) -> DataFrame:
    """Rows of the item mart as facts of ``weekly_revenue``."""
    price = F.coalesce("product_price", F.lit(0)).cast(SUM_MONEY)
    return items.select(
        metric_time("ordered_at", "week").alias(WEEK), F.lit(1).cast("bigint").alias(ROWS), price.alias("revenue")
    )


class SavedQueryResults:
    """The stored results of the saved queries under ``state_dir``, for one state of the raw tables.

    Every refresh writes a folder with the deliveries it applied and the changes of all results, and then one
    entry of the manifest.  Only folders with an entry count, so a refresh that stops midway changes nothing
    and the next one does its work.  One refresh may run at a time.
    """

    def __init__(self, spark: SparkSession, state_dir: str, models: RetailModels):
        self.spark, self.state_dir, self.models = spark, state_dir.rstrip("/"), models

    def entries(self) -> list:
        """Entries since the last fold, oldest first (one per refresh)."""
        try:
            found = self.spark.read.schema(MANIFEST).parquet(f"{self.state_dir}/manifest").collect()
        except AnalysisException as err:  # nothing stored yet
            if err.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        start = max(x["number"] for x in found if x["whole"])
        return sorted((x for x in found if x["number"] >= start), key=lambda x: x["number"])

    def _stored(self, part: str, entries: list) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.state_dir}/{x['folder']}/{part}" for x in entries])

    def sums(self, result: str) -> DataFrame:
        """The current sums of a result."""
        return summed(self._stored(result, self.entries()), result)

    def _deliveries(self, entries: list) -> DataFrame:
        """The delivery that counts of every order delivered so far."""
        return first_per_key(self._stored("deliveries", entries), ["id"], [(SEQUENCE, "desc")])

    def _raw_orders(self) -> DataFrame:
        return self.models.sources.orders.withColumn(SEQUENCE, F.lit(None).cast("bigint"))

    def orders(self) -> DataFrame:
        """The raw orders with every delivered one in its place."""
        return apply_deliveries(self._raw_orders(), self._deliveries(self.entries()))

    def _customers(self, orders: DataFrame, ids: DataFrame | None = None) -> DataFrame:
        """What the saved queries read of customers, all or those in ``ids``."""
        names, staged = self.models.customer_ids, stg_orders(orders)
        if ids is not None:
            names, staged = (x.join(ids, "customer_id", "left_semi") for x in (names, staged))
        return marts.mart_customers(names, staged).select(
            "customer_id", "customer_name", "customer_type", metric_time("first_ordered_at").alias("first_ordered_day"),
            "count_lifetime_orders",
        )

    def _sold(self, items: DataFrame, orders: DataFrame) -> DataFrame:
        """The item mart's rows of staged items, with the days of the staged ``orders``."""
        return marts.mart_order_items(items, orders, self.models.stg_products, self.models.stg_supplies)

    def _typed(self, items: DataFrame) -> DataFrame:
        """Staged items with ``is_food_item``."""
        return items.join(self.models.stg_products.select("product_id", "is_food_item"), "product_id", "left")

    def _store(self, entries: list, deliveries: DataFrame, changes: dict[str, DataFrame]) -> None:
        """Write one refresh and enter it; from then on it counts."""
        fold = len(entries) >= FOLD_AFTER
        folder = f"refresh-{uuid.uuid4().hex}"
        path = f"{self.state_dir}/{folder}"
        if fold:
            deliveries = first_per_key(
                self._stored("deliveries", entries).unionByName(deliveries), ["id"], [(SEQUENCE, "desc")]
            )

        def write(result: str, change: DataFrame) -> None:
            if fold:
                change = summed(self._stored(result, entries).unionByName(change), result)
            change.write.parquet(f"{path}/{result}")

        run_concurrently({
            "deliveries": lambda: deliveries.write.parquet(f"{path}/deliveries"),
            **{result: (lambda r=result, c=change: write(r, c)) for result, change in changes.items()},
        })
        # The orders of new customers are a coarser view of the order metrics, whose sums or changes are stored now.
        new = self.spark.read.parquet(f"{path}/order_metrics").where("customer_type = 'new'")
        summed(new, "new_customer_orders").write.parquet(f"{path}/new_customer_orders")
        number = entries[-1]["number"] + 1 if entries else 0
        entry = self.spark.createDataFrame([(number, folder, fold or not entries)], MANIFEST)
        entry.coalesce(1).write.mode("append").parquet(f"{self.state_dir}/manifest")

    def build(self) -> None:
        """Store the results over the raw tables, before any delivery."""
        raw = self._raw_orders()
        orders = stg_orders(raw)
        items = self.models.stg_order_items
        facts = order_facts(orders, self._typed(items), materialize(self._customers(raw), "customers"))
        self._store([], raw.limit(0), {
            "order_metrics": summed(facts, "order_metrics"), "weekly_revenue": summed(item_facts(self._sold(items, orders)), "weekly_revenue"),
        })

    def refresh(self, deliveries: DataFrame) -> bool:
        """Apply valid deliveries (orders with ``feed_seq``), in any batches and order; return whether any was new."""
        if not self.entries():
            self.build()
        entries = self.entries()
        applied = self._deliveries(entries)
        latest = first_per_key(deliveries, ["id"], [(SEQUENCE, "desc")])
        known = applied.select("id", F.col(SEQUENCE).alias("_applied"))
        new = latest.join(known, "id", "left").where(F.col("_applied").isNull() | (F.col(SEQUENCE) > F.col("_applied")))
        new = materialize(new.select(*applied.columns), "new-orders")
        if new.isEmpty():
            return False
        orders = self._raw_orders()
        if not applied.isEmpty():
            orders = apply_deliveries(orders, applied)
        # No result reads these columns; without them less is shuffled.
        orders = orders.withColumns({c: F.lit(None).cast(orders.schema[c].dataType) for c in ("store_id", "subtotal", "tax_paid")})

        # All orders are read twice: for those that are replaced, and for the others of the customers who gain or
        # lose an order.  Everything below is worked out from these few.
        ids = new.select("id")
        replaced = materialize(orders.join(ids, "id", "left_semi"), "orders-replaced")
        owners = materialize(replaced.select("customer").union(new.select("customer")).dropna().distinct(), "owners")
        kept = materialize(orders.join(owners, "customer", "left_semi").join(ids, "id", "left_anti"), "orders-kept")
        owners = owners.withColumnRenamed("customer", "customer_id")
        was, now = run_concurrently({
            "before": lambda: materialize(self._customers(kept.unionByName(replaced), owners), "customers-before"),
            "after": lambda: materialize(self._customers(kept.unionByName(new), owners), "customers-after"),
        }).values()
        seen = ["customer_id", "customer_type", "first_ordered_day"]
        old = was.select(F.col("customer_id"), F.struct(*seen).alias("_was"))
        differ = now.join(old, "customer_id").where(~F.struct(*seen).eqNullSafe(F.col("_was")))
        moved = differ.select(F.col("customer_id").alias("customer"))
        others = materialize(kept.join(moved, "customer", "left_semi"), "orders-moved")
        concerned = ids.union(others.select("id")).withColumnRenamed("id", "order_id")
        items = self.models.stg_order_items.withColumn("order_item_id", F.lit(None).cast("string"))  # not read either
        items = materialize(items.join(concerned, "order_id", "left_semi"), "items-concerned")
        own_items = items.join(ids.withColumnRenamed("id", "order_id"), "order_id", "left_semi")

        def facts(changed: DataFrame, customers: DataFrame) -> DataFrame:
            return order_facts(stg_orders(others.unionByName(changed)), self._typed(items), customers)

        def sold(changed: DataFrame) -> DataFrame:
            return item_facts(self._sold(own_items, stg_orders(changed)))

        self._store(entries, new, {
            "order_metrics": signed_change(facts(replaced, was), facts(new, now), "order_metrics"),
            "weekly_revenue": signed_change(sold(replaced), sold(new), "weekly_revenue"),
        })
        return True

    def new_customer_orders(self) -> DataFrame:
        """Number of orders of new customers by customer name and day."""
        return self.sums("new_customer_orders").select("customer_name", DAY, F.col(ROWS).alias("orders"))

    def order_metrics(self) -> DataFrame:
        """Order total, orders, large and food orders per order, day and customer."""
        groups, _ = RESULTS["order_metrics"]
        return self.sums("order_metrics").select(
            *groups,
            F.when(F.col("known_totals") > 0, F.col("order_total")).alias("order_total"),
            F.col(ROWS).alias("orders"),
            F.nullif("large_order", F.lit(0)).alias("large_order"),
            F.nullif("food_orders", F.lit(0)).alias("food_orders"),
        )

    def weekly_revenue(self) -> DataFrame:
        """Revenue by week starting on Monday."""
        return self.sums("weekly_revenue").select(WEEK, "revenue")
