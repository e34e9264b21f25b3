"""Stored results of the saved queries equal a full rebuild, however the deliveries arrive."""

import pytest
from pyspark.sql import functions as F

from shopworks.plans import retail_metrics as B
from shopworks.plans import saved_queries
from shopworks.plans.models import RetailModels
from shopworks.plans.refresh import apply_deliveries
from shopworks.plans.saved_queries import SavedQueryResults
from shopworks.sources.feed import split_order_feed
from shopworks.sources.read import Sources
from tests.conftest import data_dir, rows


class OtherOrders(Sources):
    """The raw tables with other orders in place of the stored ones."""

    def __init__(self, spark, root, orders):
        super().__init__(spark, root)
        self.orders = orders


def rebuilt(spark, root, orders):
    """All three results from scratch over the given orders."""
    m = RetailModels(OtherOrders(spark, root, orders))
    customers = m.customers()
    return [
        rows(B.new_customer_orders(m.stg_orders, customers)),
        rows(B.order_metrics(m.orders_with_items, customers)),
        rows(B.weekly_revenue(m.order_items)),
    ]


def stored(results):
    return [rows(results.new_customer_orders()), rows(results.order_metrics()), rows(results.weekly_revenue())]


def test_results_equal_a_rebuild_in_any_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(saved_queries, "FOLD_AFTER", 3)
    root = data_dir("odd")
    source = Sources(spark, root)
    feed = split_order_feed(source.feed())[0]
    # Made up for the test: an order with items moves to a customer who had none, then back with another day;
    # items whose order was missing get one; an order loses its total.
    known = source.orders.where("customer IS NOT NULL AND ordered_at IS NOT NULL").orderBy("id").limit(2)
    ids = source.orders.select(F.col("id").alias("order_id"))
    missing = source.items.select("order_id").join(ids, "order_id", "left_anti").distinct().limit(2)
    buyers = source.orders.select(F.col("customer").alias("id"))
    idle = source.customers.join(buyers, "id", "left_anti").orderBy("id").first()["id"]
    template = known.limit(1)
    moved = known.withColumn("customer", F.lit(idle)).withColumn("order_total", F.lit(None).cast("bigint"))
    back = known.withColumn("ordered_at", F.expr("ordered_at - INTERVAL 40 DAYS"))
    found = template.crossJoin(missing).withColumn("id", F.col("order_id")).drop("order_id")

    def numbered(df, start):
        return df.withColumn("feed_seq", F.lit(start).cast("bigint") + F.crc32("id") % 1000).select(*feed.columns)

    batches = [
        numbered(moved, 10**9), feed.where("feed_seq % 2 = 1"), numbered(found, 10**9), feed.where("feed_seq % 2 = 0"),
        numbered(back, 2 * 10**9), numbered(moved, 10**9),
    ]
    results = SavedQueryResults(spark, f"{tmp_path}/state", RetailModels(source))
    results.build()
    raw = source.orders.withColumn("feed_seq", F.lit(None).cast("bigint"))
    seen = None
    for i, batch in enumerate(batches):
        seen = batch if seen is None else seen.unionByName(batch)
        changed = results.refresh(batch)
        assert changed == (i < 5)  # the last batch is older than what is stored
        if i in (0, 2, 5):
            assert stored(results) == rebuilt(spark, root, apply_deliveries(raw, seen))


def test_an_unfinished_refresh_is_done_again(spark, tmp_path, monkeypatch):
    source = Sources(spark, data_dir("odd"))
    feed = split_order_feed(source.feed())[0]
    results = SavedQueryResults(spark, f"{tmp_path}/state", RetailModels(source))
    results.build()
    before = stored(results)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", stop)  # after all files, before the manifest's entry
        with pytest.raises(RuntimeError):
            results.refresh(feed)
    assert stored(results) == before
    assert results.refresh(feed) and not results.refresh(feed)
    assert stored(results) == rebuilt(spark, data_dir("odd"), results.orders())


def test_sums_per_order_reuse_the_shuffle_by_order(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", 5)], "order_id string, customer_id string, order_total int"
    ).withColumn("ordered_at", F.lit("2024-01-01").cast("timestamp"))
    items = spark.createDataFrame([("o1", 1), ("o1", 1)], "order_id string, is_food_item int")
    customers = spark.createDataFrame(
        [("c1", "Ann", "new", 1)], "customer_id string, customer_name string, customer_type string, count_lifetime_orders long"
    ).withColumn("first_ordered_day", F.lit("2024-01-01").cast("date"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        sums = saved_queries.summed(saved_queries.order_facts(orders, items, customers), "order_metrics")
        plan = sums._jdf.queryExecution().executedPlan().toString()
        assert [(r["order_id"], r["_rows"], r["food_orders"]) for r in sums.collect()] == [("o1", 1, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    dealt = [x for x in plan.splitlines() if "Exchange hashpartitioning(order_id" in x]
    assert dealt and not any("customer_name" in x for x in dealt)
