"""Exact percentiles of any number of values per group.

``percentile`` and ``percentile_disc`` keep all values of a group in one task.  Here the values are counted
first, which spreads a busy group over all tasks, and each percentile is then found by selection: a histogram
over the range that holds it says in which bin its rank lies, and that bin is the next, much smaller range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopworks.session import materialize

#: Bins into which a range is divided; a range of a million cents is down to one value after two divisions.
BINS = 1024


def _narrow(counted: DataFrame, targets: DataFrame) -> DataFrame:
    """Targets (``group``, ``name``, ``rank``, ``low``, ``high``) with the bin that holds their rank as new range."""
    inside = counted.join(targets, "group").where(F.col("value").between(F.col("low"), F.col("high")))
    # The highest value has a bin of its own, so a range of two values or more always shrinks.
    part = (F.col("value") - F.col("low")).cast("double") / (F.col("high") - F.col("low")).cast("double")
    bins = inside.groupBy("group", "name", "rank", F.floor(part * BINS).alias("bin")).agg(
        F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    up_to = F.sum("n").over(Window.partitionBy("group", "name").orderBy("bin"))  # over BINS + 1 rows at most
    holds = bins.withColumn("up_to", up_to).where((F.col("up_to") >= F.col("rank")) & (F.col("up_to") - F.col("n") < F.col("rank")))
    return holds.select("group", "name", (F.col("rank") - F.col("up_to") + F.col("n")).alias("rank"), "low", "high")


def exact_percentiles(
    facts: DataFrame,
    measure: Column | str,
    percentiles: Mapping[str, float],
    group_by: Sequence[str] = (),
    count: str = "n",
    with_total: bool = False,
) -> DataFrame:
    """For each group, the number of values and the value at rank ceil(p * number) for each percentile.

    ``percentiles`` maps column names to fractions above 0 and up to 1.  ``measure`` is a whole number or a
    decimal; NULL values are left out, and a group without values has NULL percentiles.  NULL is a group like
    any other.  ``with_total`` adds a row for all facts together, with NULL in all group columns.
    """
    measure = F.col(measure) if isinstance(measure, str) else measure
    values = facts.select(*group_by, measure.alias("value"))
    kind = values.schema["value"].dataType
    if not isinstance(kind, (T.IntegralType, T.DecimalType)):
        raise TypeError(f"exact percentiles need whole numbers or decimals, not {kind.simpleString()}")
    exact = kind if isinstance(kind, T.DecimalType) else T.DecimalType(20, 0)  # differences of longs fit
    group = F.struct(F.lit(False).alias("total"), *group_by).alias("group")
    counted = values.groupBy(group, F.col("value").cast(exact).alias("value")).agg(F.count("value").alias("n"))
    if with_total:
        types = {f.name: f.dataType for f in values.schema.fields}
        everything = F.struct(F.lit(True).alias("total"), *[F.lit(None).cast(types[c]).alias(c) for c in group_by])
        total = counted.groupBy("value").agg(F.sum("n").alias("n")).select(everything.alias("group"), "value", "n")
        counted = counted.union(total)
    counted = materialize(counted, "value-counts")

    sizes = counted.groupBy("group").agg(F.sum("n").alias(count), F.min("value").alias("low"), F.max("value").alias("high"))
    ranks = F.array(*[
        F.struct(F.lit(name).alias("name"), F.ceil(F.lit(Decimal(str(p))) * F.col(count)).cast("bigint").alias("rank"))
        for name, p in percentiles.items()
    ])
    wanted = sizes.where(F.col(count) > 0).select("group", "low", "high", F.inline(ranks))
    wanted = materialize(wanted.select("group", "name", "rank", "low", "high"), "percentile-ranges")
    found = [wanted.where("low = high")]
    while not (wanted := wanted.where("low < high")).isEmpty():
        wanted = materialize(_narrow(counted, wanted), "percentile-ranges")
        found.append(wanted.where("low = high"))
    values = reduce(DataFrame.union, found).groupBy("group").agg(
        *[F.max(F.when(F.col("name") == name, F.col("low"))).cast(kind).alias(name) for name in percentiles]
    )
    # A group is a struct, so groups named by NULL find each other.
    return sizes.select("group", count).join(values, "group", "left").select(*[F.col("group")[c].alias(c) for c in group_by], count, *percentiles)
