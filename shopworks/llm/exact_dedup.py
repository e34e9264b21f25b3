"""Exact duplicates by a content sort.

Texts are put in order of their bytes: sampled splitters deal the rows into ranges, each range is
sorted externally, and equal texts end up side by side, where neighbours are compared in full.  A
text that makes up more than a thousandth of all rows would fill one range, so its copies are counted
beforehand and spread over several slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopworks.llm.tables import read_table

#: Texts with more than one row in so many are spread; so there are fewer such texts than this.
HOT_SHARE = 1000
#: Characters of the text by which ranges are dealt; the digest splits texts that begin alike.
RANGE_PREFIX = 32


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one blank; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the row that stands for its text.

    Returns ``row`` (the input row as a struct, so its columns can have any names), ``keep_id`` (the
    smallest ``doc_id`` with this text), ``group_size`` (rows with this text), ``kept`` (true for one
    row of each text) and ``text_sha256``.  NULL texts equal empty ones.  Rows without ``doc_id`` come
    after all others; of repeated rows one is kept.  An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", normalised(F.col("text")).alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    total = docs.count()
    hot = (
        rows.groupBy("text_sha256")
        .agg(F.count("*").alias("hot_size"), F.min("doc_id").alias("hot_id"))
        .where(F.col("hot_size") * HOT_SHARE > total)
        .withColumn("slices", F.ceil(F.col("hot_size") * HOT_SHARE / F.lit(max(total, 1))))
    )
    ranges = ["prefix", "text_sha256", "slice"]
    dealt = (
        rows.join(F.broadcast(hot), "text_sha256", "left")  # fewer than HOT_SHARE rows
        .withColumn("prefix", F.substring("content", 1, RANGE_PREFIX))
        .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("doc_id"), "slices"), F.lit(0)))
        .repartitionByRange(*ranges)
    )
    equal = Window.partitionBy(*ranges, "content")  # the ranges already hold equal texts together
    first = equal.orderBy(F.col("doc_id").asc_nulls_last())
    whole = first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        dealt.withColumn("first_id", F.first("doc_id").over(whole))
        .withColumn("copies", F.count("*").over(whole))
        .withColumn("place", F.row_number().over(first))
        .select(
            "row",
            F.coalesce("hot_id", "first_id").alias("keep_id"),
            F.coalesce("hot_size", "copies").alias("group_size"),
            ((F.col("place") == 1) & (F.col("hot_size").isNull() | F.col("doc_id").eqNullSafe(F.col("hot_id")))).alias("kept"),
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without later copies of a text (see ``mark_duplicates``)."""
    return mark_duplicates(docs).where("kept").select("row.*")


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which copy of its text stays and how many there are."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return mark_duplicates(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
