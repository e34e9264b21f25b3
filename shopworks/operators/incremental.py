"""Incremental loading: high-water marks, new-row filters and keyed upserts.

No table format with MERGE is assumed.  An upsert returns the next state of
the table as a DataFrame (rows of the target whose key the batch does not
carry, plus the batch); the caller writes it to a new location or partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_marks(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Latest non-NULL event time of each table: (table_name, max_time)."""
    frames = [
        df.agg(F.max(col).alias("max_time")).select(F.lit(name).alias("table_name"), "max_time")
        for name, (df, col) in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest_time(target: DataFrame, column: str) -> Column:
    """The target's greatest non-NULL value of a column, as a scalar subquery."""
    return target.agg(F.max(column)).scalar()


def incremental_filter(
    source: DataFrame,
    target: DataFrame,
    column: str,
    target_column: str | None = None,
    lookback=None,
) -> DataFrame:
    """Rows of ``source`` strictly newer than the target's latest time.

    Rows at exactly the mark, earlier rows and NULL times are dropped.  When
    the target has no time at all (first run), every row is kept.
    ``lookback`` (a SQL interval text such as ``'2 days'``) moves the mark
    back to admit late rows.
    """
    mark = latest_time(target, target_column or column)
    if lookback:
        mark = mark - F.expr(f"INTERVAL {lookback}")
    return source.where((F.col(column) > mark) | mark.isNull())


def merge_upsert(target: DataFrame, batch: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Replace target rows whose key appears in the batch; insert the rest; delete nothing.

    NULL keys never match, so a NULL-keyed target row is kept and a
    NULL-keyed batch row is inserted.  Batch keys are made distinct before the
    anti join, so a key repeated in the batch costs one row in the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    batch_keys = batch.select(*keys).dropna(how="any").distinct()
    kept = target.join(batch_keys, keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))
