import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from shopworks.functions.keys import row_id
from shopworks.operators.history import join_as_of
from shopworks.operators.metrics import join_dimensions
from shopworks.sources.feed import append_json_records
from shopworks.sources.schemas import SOURCE_SCHEMAS
from shopworks.sources.seed import CURRENCY_SCHEMA, load_seed, seed_path
from tests.conftest import rows


def test_load_currency_seed(spark):
    df = load_seed(spark, seed_path("currencies"), CURRENCY_SCHEMA)
    got = {r.currency_code: r.currency_text for r in df.collect()}
    assert len(got) == 8 and got["JPY"] == "Japanese Yen"


def test_row_id_is_stable_across_partitionings(spark):
    df = spark.range(200).select(F.col("id").cast("string").alias("o"), (F.col("id") % 7).alias("p"))
    a = rows(df.coalesce(1).select("o", row_id("o", "p").alias("k")))
    b = rows(df.repartition(5).select("o", row_id("o", "p").alias("k")))
    assert a == b and len({r[1] for r in a}) == 200


def test_join_as_of_picks_valid_version(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    history = spark.createDataFrame([("a", "x", t1, t2), ("a", "y", t2, None), ("b", "z", t2, None)],
                                    "k string, v string, valid_from timestamp, valid_to timestamp")
    facts = spark.createDataFrame([("a", dt.datetime(2024, 1, 15)), ("a", t2), ("b", dt.datetime(2024, 1, 5))],
                                  "k string, t timestamp")
    got = rows(join_as_of(facts, history, "k", "t").select("k", "t", "v"))
    assert got == [("a", dt.datetime(2024, 1, 15), "x"), ("a", t2, "y"), ("b", dt.datetime(2024, 1, 5), None)]


def test_join_dimensions_two_hops(spark):
    items = spark.createDataFrame([("i1", "o1"), ("i2", "o2"), ("i3", "o9")], "item string, order_id string")
    orders = spark.createDataFrame([("o1", "c1"), ("o2", "c2")], "order_id string, customer_id string")
    customers = spark.createDataFrame([("c1", "Ann")], "customer_id string, name string")
    out = join_dimensions(items, [
        (orders, "order_id", "order_id", "order_id", ["customer_id"]),
        (customers, "order_id__customer_id", "customer_id", "customer", ["name"]),
    ])
    assert rows(out.select("item", "customer__name")) == [("i1", "Ann"), ("i2", None), ("i3", None)]


def test_join_dimensions_never_multiplies_facts(spark):
    orders = spark.createDataFrame([("o1", "s1"), ("o2", "s2"), ("o3", None)], "order_id string, store string")
    stores = spark.createDataFrame([("s1", "B"), ("s1", "A"), ("s1", None), (None, "none")], "id string, name string")
    out = join_dimensions(orders, [(stores, "store", "id", "store", ["name"])])
    assert rows(out.select("order_id", "store__name")) == [("o1", "A"), ("o2", None), ("o3", None)]


def test_append_json_records_quarantines_bad_values(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "in.json")
    # Made-up posts for the test.
    records = [{"id": "t1", "user_id": "u", "tweeted_at": "2025-02-01T10:00:00Z", "content": "ok"},
               {"id": "t2", "user_id": "u", "tweeted_at": "not a time", "content": "bad"},
               {"user_id": "u", "content": "no id"}]
    with open(src, "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records))
    out = append_json_records(spark, src, SOURCE_SCHEMAS["tweets"], f"{work}/tweets", f"{work}/quarantine")
    assert [r.id for r in out.collect()] == ["t1"]
    assert spark.read.parquet(f"{work}/tweets").count() == 1
    assert spark.read.parquet(f"{work}/quarantine").count() == 2


def test_salted_join_equals_plain_join(spark):
    from shopworks.operators.joins import salted_join, top_keys

    facts = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 17 == 0, F.lit(None))
        .otherwise((F.col("id") % 40).cast("string")).alias("k"),
        F.col("id").alias("fid"),
    )
    dim = spark.createDataFrame([("hot", "H", 1000), ("1", "one", 5), ("2", "two", 5), ("missing", "m", 0)],
                                "k string, name string, n int")
    hot = top_keys(dim, "k", "n", 2)
    for how in ("left", "inner"):
        got = salted_join(facts, dim, "k", hot, ["fid"], salts=8, how=how)
        assert rows(got.select("k", "fid", "name", "n")) == rows(facts.join(dim, "k", how).select("k", "fid", "name", "n"))


def test_salted_as_of_join_equals_plain(spark):
    from shopworks.operators.joins import top_keys

    t0 = dt.datetime(2024, 1, 1)
    history = spark.createDataFrame(
        [("hot", "x", t0, t0 + dt.timedelta(days=10)), ("hot", "y", t0 + dt.timedelta(days=10), None),
         ("c", "z", t0, None)], "k string, v string, valid_from timestamp, valid_to timestamp")
    facts = spark.range(500).select(
        F.when(F.col("id") % 5 == 0, F.lit("c")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.lit("hot")).alias("k"),
        (F.lit(t0).cast("timestamp") + F.expr("make_interval(0, 0, 0, 0, cast(id % 480 as int), 0, 0)")).alias("t"),
        F.col("id"),
    )
    hot = top_keys(facts.groupBy("k").count(), "k", "count", 1)
    salted = join_as_of(facts, history, "k", "t", hot_keys=hot, spread_by=["id"], salts=4)
    assert rows(salted) == rows(join_as_of(facts, history, "k", "t"))
