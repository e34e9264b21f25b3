import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopworks.operators import metrics as K
from shopworks.plans import retail_metrics as B

D = dt.date
ITEMS = "ordered_at timestamp, product_price decimal(19,2), is_food_item int, is_drink_item int"


def _spine(spark, start, end):
    return K.time_spine(spark, start, end)


def test_large_order_threshold(spark):
    orders = spark.createDataFrame([(dt.datetime(2024, 1, 1), Decimal(v)) for v in ("19.99", "20.00", "20.01")],
                                   "ordered_at timestamp, order_total decimal(19,2)")
    assert B.large_order(orders).first().large_order == 2


def test_revenue_growth_month_over_month(spark):
    items = spark.createDataFrame([
        (dt.datetime(2024, 1, 10), Decimal("100"), 1, 0), (dt.datetime(2024, 2, 10), Decimal("150"), 1, 0),
        (dt.datetime(2024, 4, 10), Decimal("80"), 1, 0)], ITEMS)
    got = {r[0]: r[1] for r in B.revenue_growth_mom(items, _spine(spark, "2024-01-01", "2024-04-30")).collect()}
    assert got == {D(2024, 1, 1): None, D(2024, 2, 1): 50.0, D(2024, 3, 1): -100.0, D(2024, 4, 1): None}


def test_offset_by_calendar_month(spark):
    days = _spine(spark, "2024-01-01", "2024-03-31").select(F.col("date_day").alias("metric_time__day"))
    monthly = days.groupBy(F.trunc("metric_time__day", "month").alias("m")).agg(F.count("*").alias("v"))
    got = {r.m: r.v_prev for r in K.offset_join(monthly, "m", "v", name="v_prev").collect()}
    assert got == {D(2024, 1, 1): None, D(2024, 2, 1): 31, D(2024, 3, 1): 29}


def test_trailing_seven_days(spark):
    orders = spark.createDataFrame([(dt.datetime(2024, 1, 2, 9),), (dt.datetime(2024, 1, 2, 10),), (dt.datetime(2024, 1, 4),)],
                                   "ordered_at timestamp")
    got = {r[0]: r[1] for r in B.orders_last_7_days(orders, _spine(spark, "2024-01-01", "2024-01-11")).collect()}
    assert (got[D(2024, 1, 8)], got[D(2024, 1, 9)], got[D(2024, 1, 10)], got[D(2024, 1, 11)]) == (3, 1, 1, None)
    assert got[D(2024, 1, 1)] is None


def test_cumulative_revenue_and_month_view(spark):
    items = spark.createDataFrame([
        (dt.datetime(2024, 1, 2), Decimal("5"), 1, 0), (dt.datetime(2024, 1, 3), None, 1, 0),
        (dt.datetime(2024, 2, 1), Decimal("7"), 0, 1), (None, Decimal("100"), 0, 1)], ITEMS)
    spine = _spine(spark, "2024-01-01", "2024-02-02")
    cum = {r[0]: r[1] for r in B.cumulative_revenue(items, spine).collect()}
    assert cum[D(2024, 1, 1)] is None and cum[D(2024, 1, 3)] == Decimal("5") and cum[D(2024, 2, 2)] == Decimal("12")
    months = {r[0]: r[1] for r in B.cumulative_revenue_by_month(items, spine).collect()}
    assert months == {D(2024, 1, 1): None, D(2024, 2, 1): Decimal("12")}


def test_food_share_and_zero_revenue(spark):
    items = spark.createDataFrame([
        (dt.datetime(2024, 1, 1), Decimal("3"), 1, 0), (dt.datetime(2024, 1, 1), Decimal("1"), 0, 1),
        (dt.datetime(2024, 1, 2), None, 1, 0)], ITEMS)
    pct = {r[0]: r[1] for r in B.food_revenue_pct(items).collect()}
    assert pct == {D(2024, 1, 1): 0.75, D(2024, 1, 2): None}
    rev = {r[0]: r[1] for r in B.revenue(items).collect()}
    assert rev[D(2024, 1, 2)] == Decimal("0.00")


def test_median_is_an_observed_lower_middle_value(spark):
    items = spark.createDataFrame([(dt.datetime(2024, 1, 1), Decimal(v), 1, 0) for v in ("1", "2", "3", "4")], ITEMS)
    assert B.median_revenue(items).first().median_revenue == Decimal("2.00")


def test_align_metrics_matches_null_days(spark):
    a = spark.createDataFrame([(D(2024, 1, 1), 1), (None, 2)], "metric_time__day date, x int")
    b = spark.createDataFrame([(None, 3), (D(2024, 1, 2), 4)], "metric_time__day date, y int")
    got = sorted(K.align_metrics([a, b], ["metric_time__day"]).collect(), key=lambda r: str(r[0]))
    assert [tuple(r) for r in got] == [(D(2024, 1, 1), 1, None), (D(2024, 1, 2), None, 4), (None, 2, 3)]


def test_query_metrics_shared_filter_and_alignment(spark):
    orders = spark.createDataFrame([(D(2024, 1, 1), "a", 1), (D(2024, 1, 1), "b", 2), (D(2024, 1, 2), "a", 3)],
                                   "metric_time__day date, shop string, n int")
    items = spark.createDataFrame([(D(2024, 1, 3), "a", 5)], "metric_time__day date, shop string, p int")
    out = K.query_metrics([(orders, {"orders": F.count("*"), "total": F.sum("n")}), (items, {"rev": F.sum("p")})],
                          group_by=[F.col("metric_time__day")], where=F.col("shop") == "a")
    got = sorted(tuple(r) for r in out.select("metric_time__day", "orders", "total", "rev").collect())
    assert got == [(D(2024, 1, 1), 1, 1, None), (D(2024, 1, 2), 1, 3, None), (D(2024, 1, 3), None, None, 5)]
    filled = K.fill_nulls(out, {"rev": 0})
    assert sorted(r.rev for r in filled.collect()) == [0, 0, 5]
    doubled = K.derived_metric(out, F.col("orders") * 2, "twice", ["metric_time__day"])
    assert sorted((r.twice or 0) for r in doubled.collect()) == [0, 2, 2]


def test_period_value_first_and_last(spark):
    series = spark.createDataFrame([(D(2024, 1, 1), 1), (D(2024, 1, 31), 5), (D(2024, 2, 1), None), (D(2024, 2, 2), 7)],
                                   "d date, v int")
    first = {r[0]: r[1] for r in K.first_in_period(series, "d", "v", "month").collect()}
    last = {r[0]: r[1] for r in K.first_in_period(series, "d", "v", "month", which="last").collect()}
    assert first == {D(2024, 1, 1): 1, D(2024, 2, 1): None}
    assert last == {D(2024, 1, 1): 5, D(2024, 2, 1): 7}
