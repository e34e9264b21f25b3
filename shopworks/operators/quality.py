"""Data tests and table comparison.

Each check returns the violating rows (or values), so an empty result passes
and a failure can be inspected.  NULL handling follows the usual conventions:
NULL keys are never duplicates or orphans, NULL values pass accepted-value
lists, and a predicate that is NULL passes unless ``null_fails`` is set.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL (empty text is not NULL)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their row counts ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside the accepted list, compared exactly, with their row counts ``n``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent value.

    Parent rows are counted per key first, so a parent key repeated many times
    adds one row to the shuffle.  ``check_unique`` counts the same way: in one
    query with a uniqueness test of the parent, Spark shuffles its keys once.
    """
    keys = parent.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("_parent_key")).agg(
        F.count(F.lit(1)).alias("_parent_rows")
    )
    matched = child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left")
    return matched.where(F.col("_parent_rows").isNull()).drop("_parent_key", "_parent_rows")


def check_expression(df: DataFrame, predicate: Column, null_fails: bool = False) -> DataFrame:
    """Rows where the predicate is false (and, with ``null_fails``, where it is NULL)."""
    if null_fails:
        return df.where(~F.coalesce(predicate, F.lit(False)))
    return df.where(~predicate)


def table_diff(actual: DataFrame, expected: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Multiset difference on chosen columns, NULL equal to NULL.

    A row present ``a`` times in actual and ``e`` times in expected gives
    ``max(e - a, 0)`` rows with side 'missing' and ``max(a - e, 0)`` rows with
    side 'unexpected'.  Both tables are read once: their rows are tagged,
    counted per distinct row in one aggregation (partial counts before the
    shuffle), and only rows whose counts differ are expanded.
    """
    cols = list(columns)
    tagged = actual.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_e")).unionByName(
        expected.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_e"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("_a").alias("_a"), F.sum("_e").alias("_e")).where(
        F.col("_a") != F.col("_e")
    )
    surplus = F.col("_e") - F.col("_a")
    return counts.select(
        F.when(surplus > 0, F.lit("missing")).otherwise(F.lit("unexpected")).alias("side"),
        *cols,
        F.explode(F.sequence(F.lit(1), F.abs(surplus))).alias("_copy"),
    ).drop("_copy")


def source_freshness(
    sources: dict[str, tuple[DataFrame, str]],
    as_of: _dt.datetime | str,
    warn_after_seconds: int = 24 * 3600,
) -> DataFrame:
    """Newest time of each source, its age in whole seconds at ``as_of`` and a status.

    status is 'pass' up to ``warn_after_seconds``, 'warn' above it and 'error'
    when a source has no non-NULL time.
    """
    ref = F.lit(as_of).cast("timestamp")
    frames = []
    for name, (df, column) in sources.items():
        frames.append(df.agg(F.max(column).alias("max_loaded_at")).select(F.lit(name).alias("source"), "max_loaded_at"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    age = F.floor((F.unix_micros(ref) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(1_000_000)).cast("bigint")
    return out.select(
        "source",
        "max_loaded_at",
        age.alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(age > warn_after_seconds, "warn")
        .otherwise("pass")
        .alias("status"),
    )
