"""Jobs that keep state notice sources that changed since their last call."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shopworks.jobs import build, streams
from shopworks.streaming.country_history import CountryHistoryStream, country_versions
from tests.conftest import data_dir, rows
from tests.test_streaming import _chunks, _drop_last_commit


@pytest.fixture()
def root():
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "root")
    shutil.copytree(data_dir("sf0.001"), folder, copy_function=shutil.copyfile)  # the copies can be written
    return folder


def replace(spark, root, table, rows_):
    """Put other rows in place of a table's file, under the same name."""
    path = os.path.join(root, f"{table}.parquet")
    rows_.toPandas().to_parquet(path, coerce_timestamps="us")


@pytest.mark.parametrize("job, table", [("stream_order_feed", "order_feed"), ("stream_stage_tweets", "raw_tweets"), ("stream_country_history", "profile_changes")])
def test_streams_start_over_when_a_file_was_replaced(spark, root, job, table):
    whole = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
    replace(spark, root, table, whole.limit(20))
    run = getattr(streams, job)
    assert 0 < run(spark, root).count() <= 20
    replace(spark, root, table, whole)
    assert rows(run(spark, root)) == rows(run(spark, data_dir("sf0.001")))
    assert rows(run(spark, root)) == rows(run(spark, data_dir("sf0.001")))  # nothing new


def test_country_history_in_any_batches(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    saves = spark.read.parquet(os.path.join(data_dir("odd"), "profile_changes.parquet"))
    files = _chunks(saves, "change_seq", 4, os.path.join(work, "chunks"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    stream = CountryHistoryStream(spark, os.path.join(work, "state"))
    for i, file in enumerate(reversed(files)):  # also out of order
        os.link(file, os.path.join(source, f"saves{i}.parquet"))
        if i != 1:
            stream.start(source, max_files_per_trigger=1).awaitTermination()
    _drop_last_commit(stream.checkpoint)  # the last batch is replayed on restart
    stream.start(source).awaitTermination()
    history = stream.history()
    assert rows(history) == rows(streams.stream_country_history(spark, data_dir("odd")))
    assert history.where("valid_to IS NULL").groupBy("customer_id").count().where("count <> 1").count() == 0


def test_country_versions_need_no_python_per_customer(spark):
    saves = spark.sql("""SELECT 'c' AS customer_id, timestamp_seconds(t) AS changed_at, n AS change_seq, code AS customer_country_code
        FROM VALUES (10L, 1L, 'NL'), (30L, 2L, 'NL'), (20L, 3L, 'BR'), (20L, 4L, NULL) AS saves(t, n, code)""")
    versions = country_versions(saves)
    assert rows(versions.selectExpr("customer_country_code", "unix_seconds(valid_from)", "unix_seconds(valid_to)")) == rows(
        [("NL", 10, 20), (None, 20, 30), ("NL", 30, None)]
    )
    assert "Pandas" not in versions._jdf.queryExecution().toString()


def test_marts_are_rebuilt_for_a_new_customer(spark, root):
    customers = spark.read.parquet(os.path.join(root, "raw_customers.parquet"))
    before = build.refresh_marts(spark, root).count()
    added = customers.unionByName(customers.limit(1).select(F.lit("new-customer").alias("id"), "name"))
    replace(spark, root, "raw_customers", added.cache())
    after = build.refresh_marts(spark, root)
    assert after.count() == before + 1 and after.where("customer_id = 'new-customer'").count() == 1
