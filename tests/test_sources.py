import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopworks.sources.conform import conform_source
from shopworks.sources.feed import split_order_feed
from shopworks.sources.read import read_source
from shopworks.sources.schemas import PROFILE_SCHEMA, SOURCE_SCHEMAS
from shopworks.sources.sinks import (
    export_csv, export_query, load_table, materialize_table, materialize_view, partition_report, read_csv_export,
    write_partitioned,
)
from tests.conftest import data_dir, rows


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_conform_casts_and_rejects(spark):
    text = spark.createDataFrame(
        [("s1", "cup", "41", "True", "A"), (None, "cup", "41", "false", "A"), ("s3", "cup", "x", "maybe", "A")],
        "id string, name string, cost string, perishable string, sku string")
    valid, rejected = conform_source(text, SOURCE_SCHEMAS["supplies"])
    assert [tuple(r) for r in valid.collect()] == [("s1", "cup", 41, True, "A")]
    reasons = sorted(r.reject_reason for r in rejected.collect())
    assert reasons == ["cost: not bigint; perishable: not boolean", "id: required"]


def test_feed_validation(spark):
    # Made-up feed messages covering each validity rule.
    payloads = [
        '{"id": "a", "customer": "c", "ordered_at": "2025-02-03T10:15:00", "store_id": "s", "subtotal": 100, "tax_paid": 6, "order_total": 106}',
        '{"id": "b", "ordered_at": "2025-02-03 10:15:00+00:00", "store_id": "s", "subtotal": "100"}',
        '{"id": "c", "ordered_at": "2025-02-03T10:15:00Z", "store_id": "s"}',
        '{"id": "d", "ordered_at": "03/02/2025 10:15", "store_id": "s"}',
        '{"id": "", "ordered_at": "2025-02-03T10:15:00", "store_id": "s"}',
        '{"id": "f", "ordered_at": "2025-02-03T10:15:00", "store_id": "s", "subtotal": 1.5}',
        '{"id": "g", "ordered_at": "2025-02-03T10:15:00", "store_i',
        '[1, 2]',
    ]
    feed = spark.createDataFrame([(i, dt.datetime(2025, 2, 4), p) for i, p in enumerate(payloads)],
                                 "feed_seq bigint, received_at timestamp, payload string")
    valid, rejected = split_order_feed(feed)
    got = {r.id: (r.ordered_at, r.subtotal, r.customer) for r in valid.collect()}
    t = dt.datetime(2025, 2, 3, 10, 15)
    assert got == {"a": (t, 100, "c"), "b": (t, 100, None), "c": (t, None, None)}
    assert rejected.count() == 5


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_round_trip_keeps_text_and_nulls(spark, scale):
    root = data_dir(scale)
    out = scratch()
    src = {n: read_source(spark, root, n) for n in SOURCE_SCHEMAS}
    written = export_csv(src, out, "shop")
    assert sorted(written) == sorted(f"shop_{n}" for n in SOURCE_SCHEMAS)
    for name, df in src.items():
        back = read_csv_export(spark, written[f"shop_{name}"], SOURCE_SCHEMAS[name])
        assert rows(back) == rows(df)
    assert export_csv({"empty": src["customers"].where(F.lit(False))}, out, "shop") == {}


def test_partitioned_write_round_trip(spark):
    profiles = spark.read.parquet(os.path.join(data_dir("sf0.001"), "customer_profiles.parquet"))
    path = os.path.join(scratch(), "p")
    write_partitioned(profiles, path, "customer_signup_at", ["customer_id"])
    report = partition_report(spark, path, "customer_signup_at", PROFILE_SCHEMA)
    assert report.agg(F.sum("rows")).first()[0] == profiles.count()
    back = spark.read.schema(PROFILE_SCHEMA).parquet(path)
    assert rows(back) == rows(profiles.select(*back.columns))
    for f in os.listdir(path)[:5]:
        assert f.startswith("customer_signup_at=") or f.startswith("_")


def test_load_table_modes(spark):
    df = spark.createDataFrame([("1", "a"), ("2", None)], "id string, name string")
    load_table(df, "modes_test", "replace")
    load_table(df, "modes_test", "append")
    with pytest.raises(Exception):
        load_table(df, "modes_test", "fail")
    assert load_table(df.where(F.lit(False)), "modes_test", "replace") is False
    assert spark.table("modes_test").count() == 4
    load_table(df, "modes_test", "replace")
    assert spark.table("modes_test").count() == 2


def test_view_reflects_source_changes(spark):
    src = os.path.join(scratch(), "orders")
    base = spark.createDataFrame([("1",)], "id string")
    base.write.parquet(src)
    view = materialize_view(spark, "v_test", f"SELECT id FROM parquet.`{src}`")
    assert view.count() == 1
    base.write.mode("append").parquet(src)
    assert spark.table("v_test").count() == 2


def test_table_descriptions_and_rebuild(spark):
    df = spark.createDataFrame([("1", "x")], "a string, b string")
    materialize_table(df, "described_test", "A table.", {"a": "Column a."})
    materialize_table(df, "described_test", "A table.", {"a": "Column a."})
    assert spark.table("described_test").count() == 1
    desc = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE described_test").collect()}
    assert desc["a"] == "Column a."
    extended = spark.sql("DESCRIBE TABLE EXTENDED described_test").collect()
    assert any(r.data_type == "A table." for r in extended)


def test_export_query_table_view_alias(spark):
    df = spark.createDataFrame([("n", 1)], "name string, n bigint")
    out = export_query(df, "export_test", export_as="table", alias="export_test_alias", cache=True)
    export_query(spark.table("export_test"), "export_test_view", export_as="view")
    assert rows(out) == rows(spark.table("export_test")) == rows(spark.table("export_test_view")) == [("n", 1)]
    assert spark.catalog.isCached("export_test_alias")


def test_landed_tables_join_without_shuffle(spark):
    from shopworks.jobs.io import land_sources
    from shopworks.plans.models import RetailModels
    from shopworks.sources.landing import CatalogSources
    from shopworks.sources.read import Sources

    root = data_dir("sf0.001")
    counts = {r.source: (r.rows_read, r.rows_loaded) for r in land_sources(spark, root, "landing_test", 4).collect()}
    assert counts["orders"][0] == spark.read.parquet(os.path.join(root, "raw_orders.parquet")).count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        landed = RetailModels(CatalogSources(spark, "landing_test"))
        items = landed.stg_order_items.join(landed.stg_orders, "order_id", "left")
        plan = items._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    raw = RetailModels(Sources(spark, root))
    assert rows(landed.order_items) == rows(raw.order_items)


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_read_source_same_rows_in_any_format(spark, fmt):
    from shopworks.sources.sinks import CSV_OPTIONS

    root = data_dir("odd")
    out = scratch()
    for name in ("orders", "products"):
        table = read_source(spark, root, name)
        writer = table.write.format(fmt)
        if fmt == "csv":
            writer = writer.options(**CSV_OPTIONS)
        writer.save(os.path.join(out, f"raw_{name}.{fmt}"))
        assert rows(read_source(spark, out, name, format=fmt)) == rows(table)


def test_build_stores_described_marts(spark):
    from shopworks.jobs.build import build_marts

    out = build_marts(spark, data_dir("sf0.001"), database="marts_test")
    assert out.count() > 0
    desc = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE marts_test.orders").collect()}
    assert desc["customer_order_number"].startswith("Position")
    results = spark.table("marts_test.data_test_results")
    assert results.count() == 28
