"""Refreshing marts, landing baskets, strict order messages and metrics by any dimension, on small made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopworks.jobs import build, io, metrics, streams
from shopworks.operators.joins import hot_keys, salted_join
from shopworks.plans import baskets
from shopworks.plans.refresh import apply_deliveries
from shopworks.session import materialize
from shopworks.sources.feed import split_order_feed
from shopworks.sources.schemas import SOURCE_SCHEMAS
from shopworks.sources.sinks import point_table
from tests.conftest import rows

ROOT = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
ORDERS = "id string, customer string, order_total bigint, feed_seq bigint"


def test_deliveries_apply_in_any_order_and_once(spark):
    landed = spark.createDataFrame([("a", "x", 1, None), ("a", "x", 1, None), ("b", None, 2, None)], ORDERS)
    first = spark.createDataFrame([("a", "y", 5, 1), ("c", "x", 6, 2)], ORDERS)
    second = spark.createDataFrame([("a", "x", 7, 4), ("c", None, 8, 3)], ORDERS)
    want = rows([("a", "x", 7, 4), ("b", None, 2, None), ("c", None, 8, 3)])
    assert rows(apply_deliveries(apply_deliveries(landed, first), second)) == want
    assert rows(apply_deliveries(apply_deliveries(landed, second), first)) == want
    assert rows(apply_deliveries(apply_deliveries(landed, first.union(second)), second)) == want


def test_refreshed_order_mart_equals_a_full_rebuild(spark, tmp_path):
    database = "refresh_test"
    refreshed = build.refresh_marts(spark, ROOT, database)
    for name in SOURCE_SCHEMAS:
        source = spark.read.parquet(f"{ROOT}/raw_{name}.parquet")
        if name == "orders":
            source = spark.table(f"{database}.landed_orders").drop("feed_seq")
        source.write.parquet(f"{tmp_path}/raw_{name}.parquet")
    rebuilt = build.build_marts(spark, str(tmp_path), "rebuild_test")
    assert rows(refreshed) == rows(rebuilt)
    assert rows(spark.table(f"{database}.orders")) == rows(spark.table("rebuild_test.orders"))
    assert rows(build.refresh_marts(spark, ROOT, database)) == rows(refreshed)


def test_refresh_without_new_deliveries_rewrites_nothing(spark, tmp_path):
    for name in ("customers", "orders", "items", "products", "supplies", "stores"):
        spark.read.parquet(f"{ROOT}/raw_{name}.parquet").write.parquet(f"{tmp_path}/raw_{name}.parquet")
    feed = spark.read.parquet(f"{ROOT}/order_feed.parquet")
    feed.where("feed_seq % 2 = 0").write.parquet(f"{tmp_path}/order_feed.parquet")
    database = "quiet_refresh"

    def refresh():
        result = rows(build.refresh_marts(spark, str(tmp_path), database))
        return result, [sorted(spark.table(f"{database}.{name}").inputFiles()) for name in ("orders", "customers", "landed_orders")]

    first = refresh()
    assert refresh() == first
    feed.where("feed_seq % 2 = 1").write.mode("append").parquet(f"{tmp_path}/order_feed.parquet")
    whole, _ = refresh()
    assert whole != first[0] and whole == rows(build.refresh_marts(spark, ROOT, "whole_refresh"))


def test_a_table_takes_stored_rows_without_a_copy(spark, tmp_path):
    name = "pointed_rows"
    for n in (3, 5):
        folder = f"{tmp_path}/rows{n}"
        (spark.range(n) if n == 3 else spark.table(name).unionByName(spark.range(2))).write.parquet(folder)
        table = point_table(spark, name, folder)
        assert table.count() == n and all(folder in f for f in table.inputFiles())


def test_landing_a_basket_again_adds_nothing(spark, tmp_path):
    path = f"{tmp_path}/items"
    first = spark.createDataFrame([("o1", ["s", "s", None]), ("o2", [])], "order_id string, items array<string>")
    second = spark.createDataFrame([("o1", ["s", "s", None]), ("o3", ["t"])], "order_id string, items array<string>")
    ids = {r["id"] for r in baskets.land_baskets(first, path).collect()}
    landed = baskets.land_baskets(second, path)
    assert rows(landed.select("order_id", "sku")) == rows([("o1", "s"), ("o1", "s"), ("o1", None), ("o3", "t")])
    assert ids < {r["id"] for r in landed.collect()} and landed.select("id").distinct().count() == 4


@pytest.mark.parametrize("payload, valid", [
    ('{"id": "a", "store_id": "s", "ordered_at": "2025-02-03T10:15:00"}', True),
    (' {"id": "a", "store_id": "s", "ordered_at": "2025-02-03T10:15:00", "note": "],["} ', True),
    ('{"id": "a", "store_id": "s", "ordered_at": "2025-02-03T10:15:00"} and more', False),
    ('{"id": "a", "store_id": "s", "ordered_at": "2025-02-03T10:15:00"} {"id": "b"}', False),
    ('{"id": "a", "store_id": "s", "ordered_at": "2025-02-03T10:15:00"}, {"id": "b"}', False),
    ('{"id": "a", "store_id": "s", "ordered_at": "2025-02-03T10:15:00"}]', False),
    ("{'id': 'a', 'store_id': 's', 'ordered_at': '2025-02-03T10:15:00'}", False),
])
def test_a_delivery_is_one_json_object(spark, payload, valid):
    feed = spark.createDataFrame([(1, dt.datetime(2025, 2, 3), payload)], "feed_seq long, received_at timestamp, payload string")
    accepted, rejected = split_order_feed(feed)
    assert (accepted.count(), rejected.count()) == ((1, 0) if valid else (0, 1))


def test_value_of_the_wrong_type_rejects_its_row(spark, tmp_path):
    for name in SOURCE_SCHEMAS:
        stored = spark.read.parquet(f"{ROOT}/raw_{name}.parquet").limit(3)
        if name == "supplies":
            number = F.row_number().over(Window.orderBy("id", "sku"))
            stored = stored.withColumn("cost", F.when(number == 1, "cheap").otherwise("12"))
        stored.write.parquet(f"{tmp_path}/raw_{name}.parquet")
    report = {r["source"]: (r["rows_loaded"], r["rows_rejected"]) for r in io.land_sources(spark, str(tmp_path), "landing_types").collect()}
    assert report["supplies"] == (2, 1)


def test_streams_continue_where_they_stopped(spark, tmp_path):
    feed = spark.read.parquet(f"{ROOT}/order_feed.parquet")
    feed.where("feed_seq % 2 = 0").write.parquet(f"{tmp_path}/order_feed.parquet")
    half = streams.stream_order_feed(spark, str(tmp_path)).count()
    feed.where("feed_seq % 2 = 1").write.mode("append").parquet(f"{tmp_path}/order_feed.parquet")
    both = streams.stream_order_feed(spark, str(tmp_path))
    assert half < both.count()
    assert rows(both) == rows(streams.stream_order_feed(spark, ROOT))


def test_facts_without_a_key_are_spread_and_kept(spark):
    facts = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, "rare").alias("k"))
    dim = facts.where("k IS NOT NULL").groupBy("k").agg(F.count("*").alias("n"))
    assert rows(hot_keys(dim, "k", "n", 0.5)) == [("hot",)]
    assert rows(salted_join(facts, dim, "k", hot_keys(dim, "k", "n", 0.5), ["id"]).select("id", "k", "n")) == rows(
        facts.join(dim, "k", "left").select("id", "k", "n")
    )


def test_metrics_take_any_dimension_and_filter(spark):
    daily = metrics.query_metrics(spark, ROOT, ("orders",), (), "day", None)
    assert rows(daily) == rows(metrics.metric_orders(spark, ROOT))
    by_type = metrics.query_metrics(spark, ROOT, ("revenue", "order_total"), ("customer_type",), None, "location_name IS NOT NULL")
    assert by_type.columns == ["customer_type", "revenue", "order_total"] and by_type.count() <= 3


@pytest.mark.parametrize("where, more", [
    (None, set()),
    ("IS_DRINK_ORDER AND order_total > 5", {"is_drink_order", "order_total"}),
    ("xxhash64(*) % 2 = 0", None),
])
def test_metrics_store_only_the_columns_asked_for(spark, monkeypatch, where, more):
    stored = {}

    def keep(df, name):
        stored[name] = df.columns
        return materialize(df, name)

    monkeypatch.setattr(metrics, "materialize", keep)
    metrics.query_metrics(spark, ROOT, ("food_orders",), ("location_name",), "month", where).collect()
    if more is None:  # a filter over all columns
        assert {"order_cost", "customer_type", "tax_paid_cents"} < set(stored["order-facts"])
    else:
        assert set(stored["order-facts"]) == {"order_id", "ordered_at", "is_food_order", "location_name"} | more


def test_metrics_filter_rows_without_an_order_or_key(spark, tmp_path):
    """Made-up rows: an item without an order, an order without items or customer, and a repeated order."""
    for name in ("customers", "orders", "items", "products", "supplies", "stores"):
        spark.read.parquet(f"{ROOT}/raw_{name}.parquet").limit(0 if name in ("orders", "items") else 3).write.parquet(f"{tmp_path}/raw_{name}.parquet")
    sku = spark.read.parquet(f"{tmp_path}/raw_products.parquet").first()["sku"]
    day = dt.datetime(2025, 1, 2)
    orders = [("a", None, day, "s", 1, 0, 1), ("b", "c", None, "s", 1, 0, 1), ("b", "c", None, "s", 1, 0, 1)]
    spark.createDataFrame(orders, SOURCE_SCHEMAS["orders"]).write.mode("append").parquet(f"{tmp_path}/raw_orders.parquet")
    items = [("1", "b", sku), ("2", "none", sku), ("3", "none", None)]
    spark.createDataFrame(items, SOURCE_SCHEMAS["items"]).write.mode("append").parquet(f"{tmp_path}/raw_items.parquet")
    price = spark.read.parquet(f"{tmp_path}/raw_products.parquet").where(F.col("sku") == sku).first()["price"]
    found = metrics.query_metrics(spark, str(tmp_path), ("orders", "revenue"), ("customer_id",), None, "order_cost IS NULL OR order_total > 0")
    got = {r["customer_id"]: (r["orders"], None if r["revenue"] is None else int(r["revenue"] * 100)) for r in found.collect()}
    assert got == {None: (1, price), "c": (2, 2 * price)}
