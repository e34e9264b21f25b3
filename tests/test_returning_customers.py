"""Chances of customers to order again: quality on orders not seen, and what they must not depend on."""

import pytest
from pyspark.sql import functions as F

from shopworks.jobs.metrics import PREDICTION_START
from shopworks.plans.returning_customers import returning_customers
from shopworks.sources.read import Sources
from tests.conftest import data_dir, rows


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_chances_beat_one_chance_for_all(spark, scale):
    source = Sources(spark, data_dir(scale))
    for start in (PREDICTION_START, "2024-09-01 00:00:00"):
        got = returning_customers(source.customers, source.orders, start)
        begin = F.lit(start).cast("timestamp")
        last = source.orders.where((F.col("ordered_at") < begin) & (F.col("ordered_at") >= begin - F.expr("INTERVAL 28 DAYS")))
        before = last.select(F.col("customer").alias("id")).join(source.customers, "id", "left_semi").distinct().count()
        share = before / got.count()
        came = F.col("has_ordered").cast("int")
        error, base = got.agg(F.avg((F.col("order_probability") - came) ** 2), F.avg((F.lit(share) - came) ** 2)).first()
        assert error <= 0.85 * base


def test_later_and_undated_orders_and_repeated_customers_change_no_chance(spark):
    source = Sources(spark, data_dir("odd"))
    begin = F.lit(PREDICTION_START).cast("timestamp")
    earlier = source.orders.where(F.col("ordered_at") < begin)
    got = returning_customers(source.customers, source.orders, PREDICTION_START)
    without = returning_customers(source.customers.union(source.customers), earlier, PREDICTION_START)
    assert rows(got.drop("has_ordered")) == rows(without.drop("has_ordered"))
    assert without.where("has_ordered").count() == 0
    assert got.count() == source.customers.select("id").distinct().count()
    assert got.where("order_probability IS NULL OR order_probability NOT BETWEEN 0 AND 1").count() == 0


def test_edges_of_the_period_and_no_orders(spark):
    customers = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "id string")
    times = [("a", "2025-01-03 23:59:59.999999"), ("b", "2025-01-04 00:00:00"), ("c", "2025-02-01 00:00:00"), (None, "2025-01-05 00:00:00"), ("a", None)]
    orders = spark.createDataFrame(times, "customer string, t string").select("customer", F.col("t").cast("timestamp").alias("ordered_at"))
    got = returning_customers(customers, orders, PREDICTION_START)
    assert rows(got.select("customer_id", "has_ordered")) == [("a", False), ("b", True), ("c", False)]
    none = returning_customers(customers, orders.limit(0), PREDICTION_START)
    assert none.count() == 3 and none.where("order_probability IS NULL").count() == 0
    assert returning_customers(customers.limit(0), orders, PREDICTION_START).count() == 0
