import datetime as dt

from pyspark.sql import functions as F

from shopworks.jobs.quality import model_frames
from shopworks.operators import quality as Q
from shopworks.plans.models import RetailModels
from shopworks.plans.quality_suite import DataTest, declared_tests, quality_report, violations
from shopworks.sources.read import Sources
from tests.conftest import data_dir, rows


def test_unique_and_relationship_ignore_null_keys(spark):
    child = spark.createDataFrame([(None,), (None,), ("k",), ("k",), ("orphan",)], "fk string")
    parent = spark.createDataFrame([("k",), (None,)], "pk string")
    assert rows(Q.check_unique(child, "fk")) == [("k", 2)]
    assert rows(Q.check_relationship(child, "fk", parent, "pk")) == [("orphan",)]


def test_expression_null_handling(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 1)], "a int, b int")
    assert len(Q.check_expression(df, F.col("a") == F.col("b")).collect()) == 1
    assert len(Q.check_expression(df, F.col("a") == F.col("b"), null_fails=True).collect()) == 2


def test_accepted_values_exact_and_null_passes(spark):
    df = spark.createDataFrame([("new",), ("New",), ("returning ",), (None,)], "t string")
    assert rows(Q.check_accepted_values(df, "t", ["new", "returning"])) == [("New", 1), ("returning ", 1)]


def test_freshness_boundary(spark):
    as_of = dt.datetime(2025, 2, 1)
    fresh = spark.createDataFrame([(as_of - dt.timedelta(hours=24),)], "t timestamp")
    stale = spark.createDataFrame([(as_of - dt.timedelta(hours=24, seconds=1),)], "t timestamp")
    none = spark.createDataFrame([(None,)], "t timestamp")
    got = {r.source: (r.age_seconds, r.status) for r in
           Q.source_freshness({"a": (fresh, "t"), "b": (stale, "t"), "c": (none, "t")}, as_of).collect()}
    assert got == {"a": (86400, "pass"), "b": (86401, "warn"), "c": (None, "error")}


def test_table_diff_counts_duplicates(spark):
    actual = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "id string, v int")
    expected = spark.createDataFrame([("a", 1), ("b", None), ("d", 4), ("d", 4)], "id string, v int")
    got = rows(Q.table_diff(actual, expected, ["id", "v"]))
    assert got == [("missing", "d", 4), ("missing", "d", 4), ("unexpected", "a", 1), ("unexpected", "c", 3)]


def test_parent_keys_are_shuffled_once_for_both_of_their_tests(spark, tmp_path):
    """Made-up keys: one orphan held by two rows, a repeated parent key and NULL keys on both sides."""
    tables = {"items": ["a", "b", "b", "x", "x", None], "orders": ["a", "a", "b", None, None]}
    for name, keys in tables.items():
        spark.createDataFrame([(k,) for k in keys], "order_id string").write.parquet(f"{tmp_path}/{name}")
    tests = [
        DataTest("unique", "orders", "unique", "order_id"),
        DataTest("filled", "orders", "not_null", "order_id"),
        DataTest("related", "items", "relationships", "order_id", {"parent": "orders", "field": "order_id"}),
    ]
    report = quality_report({name: spark.read.parquet(f"{tmp_path}/{name}") for name in tables}, tests)
    assert {r.test_name: r.failures for r in report.collect()} == {"unique": 1, "filled": 2, "related": 2}
    assert "ReusedExchange" in report._jdf.queryExecution().executedPlan().toString()


def test_quality_report_catches_planted_faults(spark):
    m = RetailModels(Sources(spark, data_dir("sf0.001")))
    models = model_frames(m)
    clean = {r.test_name: r.failures for r in quality_report(models).collect()}
    assert len(clean) == 28
    # Plant one fault of each kind and check the matching tests notice it.
    dup = models["stg_customers"].limit(1)
    models["stg_customers"] = models["stg_customers"].unionByName(dup).unionByName(
        dup.withColumn("customer_id", F.lit(None).cast("string")))
    models["customers"] = models["customers"].withColumn("customer_type", F.lit("vip"))
    models["stg_orders"] = models["stg_orders"].withColumn("subtotal", F.col("subtotal") + 1)
    faulty = {r.test_name: r.failures for r in quality_report(models).collect()}
    assert faulty["unique_stg_customers_customer_id"] == clean["unique_stg_customers_customer_id"] + 1
    assert faulty["not_null_stg_customers_customer_id"] == clean["not_null_stg_customers_customer_id"] + 1
    assert faulty["accepted_values_customers_customer_type"] == 1
    assert faulty["expression_is_true_stg_orders_order_total_minus_tax_paid_equals_subtotal"] > clean[
        "expression_is_true_stg_orders_order_total_minus_tax_paid_equals_subtotal"]


def test_report_counts_equal_violations(spark):
    models = model_frames(RetailModels(Sources(spark, data_dir("odd"))))
    report = {r.test_name: r.failures for r in quality_report(models).collect()}
    for test in declared_tests():
        assert report[test.name] == violations(test, models).count(), test.name
