"""Metric composition over fact DataFrames.

A metric is an aggregate of a measure, grouped by dimensions and a metric
time.  The operators here cover simple and filtered aggregates, aligning
metrics from different facts, making a time series dense against a spine,
ratios, derived expressions, period offsets, running totals and trailing
windows.

Scale notes: aggregates run partial-then-final, so a hot group costs one row
per task in the shuffle.  Running totals and trailing windows are computed
over the *daily* aggregate, whose size is bounded by the calendar (days in
the span), never by the number of facts; only that small series is ever
ordered in a single window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopworks.functions.calendar import metric_time
from shopworks.operators.ranking import first_per_key

DAY = "metric_time__day"


def time_column(grain: str) -> str:
    return f"metric_time__{grain}"


def time_bounds(df: DataFrame, ts: str) -> DataFrame:
    """One row (start, end): the first and last UTC day of a non-NULL time column."""
    day = F.to_date(F.col(ts))
    return df.agg(F.min(day).alias("start"), F.max(day).alias("end"))


def time_spine(spark: SparkSession, bounds: DataFrame | tuple, end=None, name: str = "date_day") -> DataFrame:
    """One row per day from start to end inclusive.

    ``bounds`` is either a one-row DataFrame with ``start`` and ``end`` (for
    example ``time_bounds``) or a start date with ``end`` given.  The spine is
    generated from that single row, so it never passes through the driver.
    """
    if not isinstance(bounds, DataFrame):
        bounds = spark.range(1).select(
            F.lit(bounds).cast("date").alias("start"), F.lit(end).cast("date").alias("end")
        )
    return bounds.select(F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias(name))


def period_spine(day_spine: DataFrame, grain: str, day_col: str = "date_day") -> DataFrame:
    """Distinct periods of a grain covered by a daily spine."""
    return day_spine.select(metric_time(F.col(day_col), grain).alias(time_column(grain))).distinct()


def simple_metric(
    facts: DataFrame, aggregate: Column, name: str, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate one measure by dimensions (NULL dimension values form a group)."""
    return facts.groupBy(*group_by).agg(aggregate.alias(name))


def filtered_metric(
    facts: DataFrame, aggregate: Column, name: str, predicate: Column, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Filter rows before aggregating; groups without a matching row are absent."""
    return simple_metric(facts.where(predicate), aggregate, name, group_by)


def align_metrics(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Line up metrics computed separately on the same keys.

    A full outer join on NULL-safe keys: a key present in any frame appears
    once, and a metric missing for it is NULL.
    """
    out = frames[0]
    for other in frames[1:]:
        values = [c for c in out.columns + other.columns if c not in keys]
        # Renamed keys keep apart frames that come from one table.
        renamed = other.select(*[F.col(c).alias(f"_other_{c}" if c in keys else c) for c in other.columns])
        cond = [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys]
        out = out.join(renamed, cond, "full_outer").select(
            *[F.coalesce(F.col(k), F.col(f"_other_{k}")).alias(k) for k in keys], *values
        )
    return out


def group_spine(groups: DataFrame, bounds: DataFrame, name: str) -> DataFrame:
    """One row per row of ``groups`` and day between the one-row ``bounds`` (see ``time_bounds``)."""
    start, end = bounds.select("start").scalar(), bounds.select("end").scalar()
    return groups.select("*", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias(name))


def join_to_spine(
    spine: DataFrame, metrics: DataFrame, time_col: str, fill: dict | None = None, group_by: Sequence[str] = ()
) -> DataFrame:
    """Every spine period, with the metric where there is one (NULL or ``fill`` elsewhere).

    With ``group_by`` the spine has one row per group and period.
    """
    out = spine.join(metrics, [*group_by, time_col], "left")
    if fill:
        out = out.select(
            *[F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in fill else F.col(c) for c in out.columns]
        )
    return out


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def offset_join(
    series: DataFrame, time_col: str, value_col: str, months: int = 1, name: str | None = None
) -> DataFrame:
    """Add the value ``months`` calendar months earlier, matched on the period start.

    The lookup is an equi-join on ``add_months(period, -months)``, so a gap in
    the series gives NULL instead of the value of an older period.
    """
    prev = series.select(
        F.add_months(F.col(time_col), months).alias(time_col), F.col(value_col).alias(name or f"{value_col}_prev")
    )
    return series.join(prev, time_col, "left")


def running_total(
    daily: DataFrame, spine: DataFrame, time_col: str, value_col: str, name: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """All-time running sum of a daily metric on every spine day (NULL until the first value).

    With ``group_by`` each group has its own total; ``spine`` then holds every group's days.
    """
    dense = join_to_spine(spine, daily, time_col, group_by=group_by)
    w = Window.partitionBy(*group_by).orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.select(*group_by, time_col, F.sum(value_col).over(w).alias(name))


def trailing_total(
    daily: DataFrame, spine: DataFrame, time_col: str, value_col: str, name: str, days: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Sum over the window (day - days, day] on every spine day, per group; NULL when it is empty."""
    dense = join_to_spine(spine, daily, time_col, group_by=group_by)
    w = Window.partitionBy(*group_by).orderBy(F.unix_date(F.col(time_col))).rangeBetween(-(days - 1), 0)
    return dense.select(*group_by, time_col, F.sum(value_col).over(w).alias(name))


def first_in_period(
    series: DataFrame, time_col: str, value_col: str, grain: str, which: str = "first"
) -> DataFrame:
    """Per period of ``grain``, the value on the period's earliest (or, with ``which='last'``, latest) day."""
    period = time_column(grain)
    pick = {"first": F.min_by, "last": F.max_by}[which]
    return series.groupBy(metric_time(F.col(time_col), grain).alias(period)).agg(
        pick(F.col(value_col), F.col(time_col)).alias(value_col)
    )


def join_dimensions(
    facts: DataFrame, dimensions: Sequence[tuple[DataFrame, str, str, str, Sequence[str]]]
) -> DataFrame:
    """Follow foreign keys to dimension tables and add ``entity__dimension`` columns.

    Each entry is ``(dimension, fact key column, dimension key column,
    entity name, dimension columns)``.  Only the listed dimensions are joined,
    each as a left join on one key.  Entries may use columns added by
    earlier entries, which allows two hops (item -> order -> customer).  A key that a dimension lists more than
    once counts once, with its smallest values, so facts are never multiplied.
    """
    out = facts
    for dim, fact_key, dim_key, entity, columns in dimensions:
        renamed = first_per_key(dim.select(dim_key, *[c for c in columns if c != dim_key]), [dim_key], []).select(
            F.col(dim_key).alias(f"_{entity}_key"), *[F.col(c).alias(f"{entity}__{c}") for c in columns]
        )
        out = out.join(renamed, out[fact_key] == renamed[f"_{entity}_key"], "left").drop(f"_{entity}_key")
    return out


def fill_nulls(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULL metric values (for example after a spine join); adds no rows."""
    return df.select(*[F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c) for c in df.columns])


def derived_metric(metrics: DataFrame, expression: Column, name: str, keys: Sequence[str]) -> DataFrame:
    """A metric computed from other, already aligned metrics (for example ``2 * orders``)."""
    return metrics.select(*keys, expression.alias(name))


def query_metrics(
    facts: Sequence[tuple[DataFrame, dict[str, Column]]],
    group_by: Sequence[Column],
    where: Column | None = None,
) -> DataFrame:
    """Evaluate several metrics over one or more facts with a shared filter and grouping.

    Each entry is a fact table and its metrics ``{name: aggregate}``.  All
    metrics of one fact are computed in a single aggregation (one scan, one
    shuffle); facts are then aligned on the grouping keys with NULL-safe
    full outer joins.  ``where`` applies to every fact and may use a column
    that is not grouped.
    """
    frames = []
    for df, aggregates in facts:
        rows = df.where(where) if where is not None else df
        frames.append(rows.groupBy(*group_by).agg(*[agg.alias(name) for name, agg in aggregates.items()]))
    keys = [c for c in frames[0].columns if c not in {n for _, a in facts for n in a}]
    return align_metrics(frames, keys) if len(frames) > 1 else frames[0]


def trailing_distinct(
    facts: DataFrame, spine: DataFrame, time_col: str, entity: str, windows: dict[str, int]
) -> DataFrame:
    """Different entities seen in the trailing days of every spine day, one column per window length.

    A distinct count cannot be added up over days, but presence can: a day on which an entity is seen keeps it
    present until the window has passed or it is seen again, whichever comes first.  Each such day thus adds 1
    on its date and takes it back at the end, and the running total of these changes over the calendar is the
    exact count.  Facts without an entity or a time count nowhere.
    """
    days = facts.select(entity, time_col).dropna().distinct()
    again = F.lead(time_col).over(Window.partitionBy(entity).orderBy(time_col))  # at most one row per day
    days = days.withColumn("_again", again)
    changes = F.array(
        F.struct(F.col(time_col).alias("day"), *[F.lit(1).alias(name) for name in windows]),
        *[
            F.struct(F.least(F.date_add(time_col, length), "_again").alias("day"), *[F.lit(-int(name == x)).alias(x) for x in windows])
            for name, length in windows.items()
        ],
    )
    daily = days.select(F.inline(changes)).groupBy("day").agg(*[F.sum(name).alias(name) for name in windows])
    so_far = Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # over the calendar
    dense = join_to_spine(spine, daily.withColumnRenamed("day", time_col), time_col)
    return dense.select(time_col, *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in windows])
