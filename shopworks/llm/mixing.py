"""Mixing sources to target weights by systematic sampling.

Within a source the documents stand in one line, ordered by size.  Each stretches over its expected
number of copies; the line is shifted by one random offset, and a document is taken once for every
whole number it crosses.  The words taken from a source so stay within about one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopworks.llm.tables import read_table
from shopworks.session import materialize

#: Weights of the sources in order of name, repeating.
WEIGHTS = (1, 2, 3)
#: Most copies of a document, and so the most that a source can give, as a multiple of its size.
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source: ``sizes`` (source, source_size) with a column ``target``.

    All words are shared by weight.  A share above ``most`` times its source's size stops there and
    the rest is shared again.  In order of size per weight the sources that stop come first, so one
    pass over running sums finds the level at which the others share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    size, weight = F.col("source_size"), F.col("weight")
    words_left = F.sum(size).over(whole) - most * (F.sum(size).over(so_far) - size)
    weight_left = F.sum(weight).over(whole) - F.sum(weight).over(so_far) + weight
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
        .withColumn("level", words_left / weight_left)
        .withColumn("stops", weight * F.col("level") >= most * size)
        .withColumn("level", F.first(F.when(~F.col("stops"), F.col("level")), ignorenulls=True).over(whole))
        .select("source", "source_size", F.when(F.col("stops"), most * size).otherwise(weight * F.col("level")).cast("double").alias("target"))
    )


def plan_copies(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``row`` (the input row as a struct), ``size`` (words), ``source_size``, ``target`` (of its
    source) and ``copies`` (0 to ``MOST_COPIES``).  The same rows and seed give the same mix however
    the table is partitioned.  A NULL source is a source of its own; rows without words may be taken
    but add nothing; repeated rows are sampled like any others; an empty table gives an empty result.
    """
    order = ["source", "size", "doc_id"]
    line = (
        docs.select(F.struct("*").alias("row"), "source", size.alias("size"), "doc_id")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("position", F.monotonically_increasing_id())  # partition number, then place in it
        .withColumn("part", F.shiftright("position", 33))
    )
    line = materialize(line, "mix-line")
    parts = line.groupBy("source", "part").agg(F.min("position").alias("start"), F.count("*").alias("rows"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.withColumn("before", F.sum("rows").over(earlier) - F.col("rows"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shift = F.pmod(F.xxhash64("p.source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    parts = materialize(
        parts.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source"))
        .select("p.source", "part", "start", "before", "source_size", "target", rate.alias("rate"), shift.alias("shift")),
        "mix-parts",
    )
    ordinal = F.col("before") + F.col("position") - F.col("start")
    whole = F.floor("rate")
    crossed = F.floor((F.col("rate") - whole) * (ordinal + 1) + F.col("shift")) - F.floor((F.col("rate") - whole) * ordinal + F.col("shift"))
    return (
        line.alias("l").join(parts.alias("p"), F.expr("l.part = p.part AND l.source <=> p.source"))
        .select("row", "size", "source_size", "target", (whole + crossed).alias("copies"))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    planned = plan_copies(docs, word_count(F.col("text")), weights, seed).where("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's target."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    planned = plan_copies(docs, F.col("words"))
    return planned.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
