"""Typed landing tables in the catalog, laid out for the joins that follow.

``land_to_catalog`` enforces each source's declared schema (rejected rows go
to a quarantine table with their reasons) and stores the typed rows as
catalog tables.  Orders are bucketed by their id and items by their order id,
into the same number of buckets, and sorted within buckets: the item-to-order
join of every later mart then reads matching buckets side by side, with no
shuffle of either table.

``CatalogSources`` reads the landed tables with the same interface as
``Sources``, so every model can run on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.sources.conform import REASON, conform_columns, normalize_product_type
from shopworks.sources.schemas import SOURCE_SCHEMAS
from shopworks.sources.sinks import replace_table

# Bucket column of each source stored bucketed; both join on the order id.
BUCKETED = {"orders": "id", "items": "order_id"}


def land_source(
    df: DataFrame, name: str, database: str, buckets: int
) -> tuple[str, str]:
    """Land one source; returns (typed table, quarantine table)."""
    checked = conform_columns(df, SOURCE_SCHEMAS[name])
    if name == "products":
        checked = checked.withColumn("type", normalize_product_type("type"))
    typed, quarantine = f"{database}.{name}", f"{database}.{name}_rejected"
    valid = checked.where(F.col(REASON).isNull()).drop(REASON)
    if name in BUCKETED:
        key = BUCKETED[name]
        dealt = valid.repartition(buckets, key)
        replace_table(dealt, typed, dealt.write.bucketBy(buckets, key).sortBy(key))
    else:
        replace_table(valid, typed)
    replace_table(checked.where(F.col(REASON).isNotNull()), quarantine)
    return typed, quarantine


def append_landed(rows: DataFrame, name: str, database: str) -> None:
    """Append typed rows to a landed table, in the buckets that it has; nothing is written when there are none."""
    spark, table = rows.sparkSession, f"{database}.{name}"
    if rows.isEmpty():
        return
    stored = {x["col_name"]: x["data_type"] for x in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    writer = rows.write
    if name in BUCKETED and stored.get("Num Buckets", "").isdigit():
        buckets, key = int(stored["Num Buckets"]), BUCKETED[name]
        writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.mode("append").saveAsTable(table)


class CatalogSources:
    """Typed handles on landed catalog tables, with the same attributes as ``Sources``."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.spark.table(f"{self.database}.{name}")
        raise AttributeError(name)
