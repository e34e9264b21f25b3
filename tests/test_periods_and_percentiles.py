"""Exact percentiles, trailing distinct counts, tables by period and writes whose folders follow their size."""

import datetime as dt
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from shopworks.jobs import io
from shopworks.operators.metrics import time_spine, trailing_distinct
from shopworks.operators.percentiles import exact_percentiles
from shopworks.plans import retail_metrics as B
from shopworks.sources.periods import PeriodTable
from shopworks.sources.sinks import write_partitioned
from tests.conftest import data_dir, rows


def at_rank(values, p):
    found = sorted(v for v in values if v is not None)
    return found[math.ceil(p * len(found)) - 1] if found else None


def test_percentiles_equal_sorting(spark):
    rng = random.Random(4)
    facts = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, rng.randint(-3, 3), rng.randint(-(10**17), 10**17)])) for _ in range(900)]
    facts += [("one", 7), ("none", None), ("edges", 2**63 - 1), ("edges", -(2**63)), ("edges", 0)]
    df = spark.createDataFrame(facts, "g string, v bigint")
    found = exact_percentiles(df, "v", {"low": 0.1, "mid": 0.5, "top": 1}, ["g"], with_total=True)
    groups = [(g, [v for k, v in facts if k == g]) for g in {k for k, _ in facts}] + [(None, [v for _, v in facts])]
    want = [(g, sum(v is not None for v in own), *(at_rank(own, p) for p in (0.1, 0.5, 1))) for g, own in groups]
    assert rows(found) == rows(want)
    assert rows(exact_percentiles(df, "v", {"mid": 0.5}).select("mid")) == [(at_rank([v for _, v in facts], 0.5),)]
    with pytest.raises(TypeError):
        exact_percentiles(df, F.col("v").cast("double"), {"mid": 0.5})


def test_exact_median_price_of_each_day(spark):
    from shopworks.plans.models import RetailModels
    from shopworks.sources.read import Sources

    items = RetailModels(Sources(spark, data_dir("sf0.001"))).order_items
    days = {}
    for day, price in items.select(F.to_date("ordered_at"), "product_price").collect():
        days.setdefault(day, []).append(price)
    assert rows(B.median_revenue(items, exact=True)) == rows([(d, at_rank(v, 0.5)) for d, v in days.items()])


def test_trailing_distinct_equals_recount(spark):
    rng, start = random.Random(8), dt.date(2024, 2, 20)
    facts = [(rng.choice("abcde") if rng.random() < 0.9 else None, start + dt.timedelta(rng.choice([0, 1, 2, 5, 9, 14, 30, 31]))) for _ in range(60)]
    df = spark.createDataFrame([*facts, ("a", None)], "who string, day date")
    spine = time_spine(spark, start, start + dt.timedelta(45), name="day")
    found = trailing_distinct(df, spine, "day", "who", {"three": 3, "ten": 10})
    want = []
    for i in range(46):
        day = start + dt.timedelta(i)
        want.append((day, *(len({w for w, d in facts if w and 0 <= (day - d).days < n}) for n in (3, 10))))
    assert rows(found) == rows(want)


def files_by_period(table):
    found = {}
    for period, file in table.read().select("period", F.input_file_name()).distinct().collect():
        found.setdefault(period, set()).add(file)
    return found


@pytest.mark.parametrize("grain", ["day", "month"])
def test_merge_rewrites_only_the_periods_concerned(spark, grain):
    def orders(*data):
        return spark.createDataFrame(data, "id string, at string, n int").withColumn("at", F.col("at").cast("timestamp"))

    first = [("a", "2024-01-05", 1), ("a", "2024-01-05", 1), ("b", "2024-02-06", 1), ("c", "2024-03-01", 1), ("d", None, 1), (None, "2024-05-02", 1)]
    new = [("b", "2024-03-01", 2), ("z", "2024-04-09", 2)]
    table = PeriodTable(spark, f"merge_test_{grain}", "id", "at", grain)
    table.replace(orders(*first))
    before = files_by_period(table)
    want = rows(orders(*[x for x in first if x[0] != "b"], *new))
    for batches in ([new], [new], [new[:1], new[1:]]):  # again, and in other batches
        written = {p for batch in batches for p in table.merge(orders(*batch))}
        assert rows(table.read().drop("period")) == want
        after = files_by_period(table)
        assert all(after[p] == before[p] for p in before if p not in written)
        before = after
    assert {"2024-01", "2024-05", "undated"} <= {p[:7] for p in before} and "2024-02" not in {p[:7] for p in before}


def test_month_and_day_grain_store_the_same_orders(spark):
    root = data_dir("odd")
    assert rows(io.merge_orders_by_month(spark, root, "day")) == rows(io.merge_orders_by_month(spark, root))


def test_folders_follow_the_size_of_the_data(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(100)]
    data = [(i, d) for i, d in enumerate(days)] + [(i, days[40]) for i in range(500)] + [(1, None)] * 3
    df = spark.createDataFrame(data, "id int, day date")
    counts = {}
    for grain in ("day", "month"):
        for rows_per_file in (50, 10_000):
            path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
            write_partitioned(df, path, "day", ["id"], grain=grain, rows_per_file=rows_per_file)
            back = spark.read.schema(df.schema).parquet(path)
            assert rows(back.select("id", "day")) == rows(df)
            counts[grain, rows_per_file] = len([f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")])
    assert counts["day", 10_000] <= 2 and counts["month", 10_000] <= 2  # one for the dates, one for rows without
    assert 10 <= counts["day", 50] <= 30


def test_appending_to_a_landed_table_that_has_rows(spark):
    root, database = data_dir("sf0.001"), "append_test"
    io.land_sources(spark, root, database, buckets=4)
    before = spark.table(f"{database}.orders").count()
    valid = io.append_order_feed(spark, root, database)
    assert before > 0 and spark.table(f"{database}.orders").count() == before + valid.count()
    appended = valid.select(*spark.table(f"{database}.orders").columns)
    assert appended.exceptAll(spark.table(f"{database}.orders")).count() == 0
    assert spark.table(f"{database}.orders_rejected_deliveries").count() > 0
    io.append_order_feed(spark, root, "append_first_test")  # lands the raw orders first
    assert spark.table("append_first_test.orders").count() == before + valid.count()
