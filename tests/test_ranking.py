import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopworks.operators.ranking import first_per_key, sequence_number
from tests.conftest import rows


def _skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        cust = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"c{rnd.randrange(50)}")
        day = None if rnd.random() < 0.03 else rnd.randrange(30)
        rows.append((cust, day, f"o{rnd.randrange(n // 2)}", rnd.randrange(5)))
    rows += rows[:20]  # exact repeats
    return spark.createDataFrame(rows, "cust string, day int, oid string, v int")


def test_sequence_number_equals_window_row_number(spark):
    df = _skewed(spark)
    got = sequence_number(df, ["cust"], [("day", "asc_nulls_last"), ("oid", "asc")], name="n",
                          buckets=[("day", None), ("oid", 2)])
    w = Window.partitionBy("cust").orderBy(F.col("day").asc_nulls_last(), "oid", "v")
    want = df.withColumn("n", F.row_number().over(w))
    assert rows(got) == rows(want)
    per_group = got.groupBy("cust").agg(F.count("*").alias("c"), F.max("n").alias("m"), F.countDistinct("n").alias("d"))
    assert all(r.c == r.m == r.d for r in per_group.collect())


def test_first_per_key_matches_window(spark):
    df = _skewed(spark)
    got = first_per_key(df, ["cust"], [("day", "asc_nulls_last")])
    w = Window.partitionBy("cust").orderBy(
        F.col("day").asc_nulls_last(), F.col("oid").asc_nulls_last(), F.col("v").asc_nulls_last()
    )
    want = df.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r")
    assert rows(got) == rows(want)


def test_first_per_key_descending_time(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, None), ("b", None, "z"), ("b", 2, "w")], "k string, t int, v string"
    )
    got = {r.k: (r.t, r.v) for r in first_per_key(df, ["k"], [("t", "desc")]).collect()}
    assert got == {"a": (3, "y"), "b": (2, "w")}


def test_sequence_number_default_cells_and_descending(spark):
    df = _skewed(spark)
    got = sequence_number(df, ["cust"], [("day", "desc"), ("oid", "asc")], name="n")
    w = Window.partitionBy("cust").orderBy(F.col("day").desc_nulls_last(), "oid", "v")
    assert rows(got) == rows(df.withColumn("n", F.row_number().over(w)))


def test_sequence_number_on_date_cells(spark):
    df = _skewed(spark).withColumn("d", F.expr("date_add(DATE'2024-01-01', day)"))
    got = sequence_number(df, ["cust"], [("d", "asc_nulls_last"), ("oid", "asc")], name="n")
    w = Window.partitionBy("cust").orderBy(F.col("d").asc_nulls_last(), "oid", "day", "v")
    assert rows(got) == rows(df.withColumn("n", F.row_number().over(w)))


def test_sequence_number_with_counts_of_another_table(spark):
    df = _skewed(spark)
    some = df.where("cust IN ('hot', 'c1', 'c2') OR cust IS NULL")
    got = sequence_number(some, ["cust"], [("day", "asc_nulls_last"), ("oid", "asc")], name="n", counted=df.drop("v"))
    w = Window.partitionBy("cust").orderBy(F.col("day").asc_nulls_last(), "oid", "v")
    assert rows(got) == rows(some.withColumn("n", F.row_number().over(w)))
