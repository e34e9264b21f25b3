import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopworks.functions import cents_to_dollars, metric_time, surrogate_key, synthetic_customer_attributes
from shopworks.functions.calendar import calendar_attributes, within_hours


def test_cents_to_dollars_exact(spark):
    df = spark.createDataFrame([(1999,), (-1,), (0,), (None,), (9223372036854775807,)], "c bigint")
    got = [r[0] for r in df.select(cents_to_dollars("c")).collect()]
    assert got == [Decimal("19.99"), Decimal("-0.01"), Decimal("0.00"), None, Decimal("92233720368547758.07")]
    assert df.select(cents_to_dollars("c")).schema[0].dataType.simpleString() == "decimal(19,2)"


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([("SUP-001", "JAF-001"), ("a", None), (None, "a"), ("a", "")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] == "0c1009250b32f19a8c96b44ba55d3cb3"
    assert len(set(keys[1:])) == 3


def test_synthetic_attributes_depend_only_on_id(spark):
    ids = spark.range(500).select(F.concat(F.lit("c-"), F.col("id").cast("string")).alias("id"))
    attrs = synthetic_customer_attributes("id")
    cols = [F.col("id")] + [v.alias(k) for k, v in attrs.items()]
    one = sorted(ids.coalesce(1).select(*cols).collect())
    many = sorted(ids.repartition(8).select(*cols).collect())
    assert one == many
    for r in one:
        assert r.customer_email.count("@") == 1
        assert len(r.customer_country_code) == 2 and r.customer_country_code.isupper()
        assert r.customer_signup_at is not None


def test_seasons_and_calendar(spark):
    rows = [(dt.datetime(2024, 3, 20, 12),), (dt.datetime(2024, 3, 21, 0),), (dt.datetime(2024, 12, 20, 23, 59),),
            (dt.datetime(2024, 12, 21, 7, 5),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    attrs = calendar_attributes("t")
    got = df.select(*[v.alias(k) for k, v in attrs.items()]).collect()
    assert [r.season for r in got] == ["winter", "spring", "fall", "winter", None]
    assert got[3].minute_of_day == 7 * 60 + 5
    assert got[3].weekday == 5 and got[3].is_weekend  # 2024-12-21 is a Saturday
    assert got[4].weekday is None and got[4].is_weekend is None


def test_opening_hours(spark):
    rows = [(dt.datetime(2024, 1, 8, 7, 0),), (dt.datetime(2024, 1, 8, 20, 0),), (dt.datetime(2024, 1, 13, 7, 30),),
            (dt.datetime(2024, 1, 8, 19, 59, 59),), (dt.datetime(2024, 1, 14, 14, 59),), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t timestamp").select(within_hours("t")).collect()]
    assert got == [True, False, False, True, True, None]


def test_metric_time_week_starts_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    got = [r[0] for r in df.select(metric_time("d", "week")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    assert df.select(metric_time("d", "month")).first()[0] == dt.date(2024, 1, 1)


def test_synthetic_attributes_seed_changes_values(spark):
    ids = spark.range(50).select(F.col("id").cast("string").alias("id"))
    a = ids.select(synthetic_customer_attributes("id")["customer_email"]).collect()
    b = ids.select(synthetic_customer_attributes("id", seed="other")["customer_email"]).collect()
    assert a != b and len({r[0] for r in b}) == 50
