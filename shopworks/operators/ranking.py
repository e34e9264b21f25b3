"""Ranking within groups that stays balanced when one group is huge.

``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a third of the data would be sorted by a single task.  The operators
here avoid that:

* ``sequence_number`` numbers rows within a group in a given order.  It cuts
  each large group into ordered cells along the leading order keys (for orders:
  the day and a prefix of the order id), numbers rows within each cell, and adds
  the row count of the group's earlier cells.  The cell count table has one
  row per cell, and its running sum is ordered per group over cells only.
* ``first_per_key`` keeps one row per key with an aggregate (``min`` over a
  struct), which Spark computes partially before the shuffle, so a hot key
  sends one row per task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: ``sequence_number`` cuts groups with more rows than this into cells, but only so many, the largest.
LARGE_GROUP, MOST_LARGE_GROUPS = 1_000, 1_000


def _orderable(dt: T.DataType) -> bool:
    return not isinstance(dt, T.MapType)


def _sort_spec(order_by: Sequence[tuple[str, str]]) -> list[Column]:
    specs = []
    for name, how in order_by:
        c = F.col(name)
        specs.append(
            {
                "asc": c.asc_nulls_first(),
                "asc_nulls_last": c.asc_nulls_last(),
                "desc": c.desc_nulls_last(),
                "desc_nulls_first": c.desc_nulls_first(),
            }[how]
        )
    return specs


def _null_safe(col: Column, name: str, dt: T.DataType) -> list[Column]:
    """A NULL flag and a non-NULL stand-in, so plain equality on both is NULL-safe equality."""
    if isinstance(dt, T.StringType):
        default = F.lit("")
    elif isinstance(dt, T.DateType):
        default = F.lit("1970-01-01").cast(dt)
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        default = F.lit("1970-01-01 00:00:00").cast(dt)
    elif isinstance(dt, T.BooleanType):
        default = F.lit(False)
    else:
        default = F.lit(0).cast(dt)
    return [col.isNull().alias(f"{name}_n"), F.coalesce(col, default).alias(f"{name}_v")]


def sequence_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[tuple[str, str]],
    name: str = "row_number",
    buckets: Sequence[tuple[str, int | None]] | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group from 1 in the given order (NULL keys form one group).

    ``order_by`` lists ``(column, direction)`` with direction one of ``asc``
    (NULL first), ``asc_nulls_last``, ``desc`` (NULL last) or
    ``desc_nulls_first``.  The remaining columns break ties, so equal numbers
    are only ever swapped between identical rows and a recomputed partition
    gives the same answer.

    ``buckets`` cuts the largest groups into ordered cells along the leading
    order keys: ``(column, None)`` uses the value, ``(column, k)`` the first
    ``k`` characters of a text key, which keeps the order.  Rows are numbered
    within their cell (a shuffle on group and cell, so a huge group is spread
    over many tasks), and each cell adds the row count of the group's earlier
    cells, taken from a count table with one row per cell.  Any other group is
    one cell and needs no counts.  The default cell is the first order key.

    The counts are taken from ``counted`` if given: a table that is cheaper to
    read than ``df`` and has the same rows of each of its groups.
    """
    buckets = list(buckets or [(order_by[0][0], None)])
    directions = dict(order_by)
    for (col, _), (ocol, _) in zip(buckets, order_by):
        if col != ocol:
            raise ValueError("buckets must follow the leading order keys")
    types = {f.name: f.dataType for f in df.schema.fields}
    group_cols, cell_cols, cell_order = [], [], []
    is_large = F.col("_seq_large")  # NULL in the other groups
    for i, c in enumerate(partition_by):
        group_cols += _null_safe(F.col(c), f"_sg{i}", types[c])
    for i, (c, width) in enumerate(buckets):
        value = F.when(is_large, F.substring(F.col(c), 1, width) if width else F.col(c))
        cell_cols += _null_safe(value, f"_sb{i}", T.StringType() if width else types[c])
        cell_order.append((value, f"_sb{i}", directions[c]))
    g_names = [f"_sg{i}_{s}" for i in range(len(partition_by)) for s in ("n", "v")]
    c_names = [f"_sb{i}_{s}" for i in range(len(buckets)) for s in ("n", "v")]
    counted = df if counted is None else counted
    sizes = counted.select(*group_cols).groupBy(*g_names).agg(F.count(F.lit(1)).alias("_seq_n"))
    large = sizes.where(F.col("_seq_n") > LARGE_GROUP).orderBy(F.desc("_seq_n")).limit(MOST_LARGE_GROUPS)
    large = F.broadcast(large.select(*g_names, F.lit(True).alias("_seq_large")))

    def keyed(rows: DataFrame) -> DataFrame:
        grouped = rows.select("*", *group_cols).join(large, g_names, "left")
        return grouped.select("*", *cell_cols, *[v.alias(n) for v, n, _ in cell_order])

    used = set(partition_by) | {c for c, _ in order_by}
    ties = [(f.name, "asc") for f in df.schema.fields if f.name not in used and _orderable(f.dataType)]
    local = Window.partitionBy(*g_names, *c_names).orderBy(*_sort_spec(list(order_by) + ties))
    numbered = keyed(df).withColumn("_seq_local", F.row_number().over(local))

    cells = keyed(counted).where(is_large).groupBy(*g_names, *c_names, *[n for _, n, _ in cell_order]).agg(F.count(F.lit(1)).alias("_seq_n"))
    earlier = (
        Window.partitionBy(*g_names)
        .orderBy(*_sort_spec([(n, how) for _, n, how in cell_order]))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = cells.select(
        *g_names, *c_names, F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_offset")
    )
    joined = numbered.join(offsets, [*g_names, *c_names], "left")
    number = (F.col("_seq_local") + F.coalesce("_seq_offset", F.lit(0))).cast("bigint")
    return joined.select(*df.columns, number.alias(name))


def _ascending_key(df: DataFrame, name: str, how: str) -> Column:
    """A column whose ascending order equals the requested order on ``name``."""
    col = F.col(name)
    if not how.startswith("desc"):
        return col
    dt = df.schema[name].dataType
    if isinstance(dt, T.TimestampType):
        return -F.unix_micros(col)
    if isinstance(dt, T.DateType):
        return -F.unix_date(col)
    if isinstance(dt, T.NumericType):
        return -col
    raise ValueError(f"descending order on {dt.simpleString()} column {name!r} is not supported")


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[tuple[str, str]],
) -> DataFrame:
    """Keep one row per key: the first in ``order_by``; remaining columns break ties
    (non-NULL before NULL, then ascending).

    Directions are ``asc`` (NULL first), ``asc_nulls_last``, ``desc`` (NULL
    last) and ``desc_nulls_first``; descending works on numbers, dates and
    times.  NULL keys form one group.  It runs as ``min`` over a struct, which
    Spark aggregates partially before the shuffle.
    """
    used = set(key)
    parts: list[Column] = []
    for i, (c, how) in enumerate(order_by):
        nulls_last = how in ("asc_nulls_last", "desc")
        flag = F.col(c).isNull() if nulls_last else F.col(c).isNotNull()
        parts += [flag.alias(f"_f{i}"), _ascending_key(df, c, how).alias(f"_k{i}")]
    payload = []
    for f in df.schema.fields:
        if f.name not in used and _orderable(f.dataType):
            # Ties go to the row with values present, then the smallest values.
            payload += [F.col(f.name).isNull().alias(f"_n_{f.name}"), F.col(f.name).alias(f"_v_{f.name}")]
    best = df.groupBy(*key).agg(F.min(F.struct(*parts, *payload)).alias("_best"))
    return best.select(
        *[F.col(c) if c in used else F.col(f"_best._v_{c}").alias(c) for c in df.columns]
    )
