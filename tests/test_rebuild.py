"""Stored tables can be rebuilt, shops may be listed twice, and streams read folders."""

import os

import pytest
from pyspark.sql import functions as F

from shopworks.jobs import io, metrics, models, streams
from shopworks.plans import landing
from shopworks.sources.schemas import SOURCE_SCHEMAS

ROOT = f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.mark.parametrize("job, table", [
    (models.mart_products, "marts.products"),
    (io.materialize_table, None),
    (metrics.weekly_revenue, None),
])
def test_rebuild_keeps_results_of_the_build_before(spark, job, table):
    first = job(spark, ROOT)
    rows = first.count()
    if table:
        spark.sql(f"DROP TABLE {table}")  # as in a new session, whose catalog does not know the table
    assert job(spark, ROOT).count() == rows
    assert len(first.collect()) == rows


def test_shop_listed_twice_does_not_repeat_orders(spark):
    orders = spark.read.parquet(f"{ROOT}/raw_orders.parquet")
    stores = spark.read.parquet(f"{ROOT}/raw_stores.parquet")
    assert landing.trading_status(orders, stores.union(stores)).count() == orders.count()


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    feed = spark.read.parquet(f"{ROOT}/order_feed.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/order_feed.parquet")
    whole = streams.stream_order_feed(spark, ROOT)
    parts = streams.stream_order_feed(spark, str(tmp_path))
    assert whole.count() == parts.count() > 0
    assert whole.agg(F.sum("order_total")).first() == parts.agg(F.sum("order_total")).first()


def test_empty_source_is_reported(spark, tmp_path):
    for name in SOURCE_SCHEMAS:
        stored = spark.read.parquet(f"{ROOT}/raw_{name}.parquet")
        stored.limit(0 if name == "tweets" else 3).write.parquet(f"{tmp_path}/raw_{name}.parquet")
    counts = {row["source"]: row["rows_read"] for row in io.land_sources(spark, str(tmp_path), "landing_empty").collect()}
    assert counts == {name: 0 if name == "tweets" else 3 for name in SOURCE_SCHEMAS}
