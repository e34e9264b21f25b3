"""Reading corpus tables and joining decisions back to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Bytes of rows that Python workers receive at a time; texts differ too much in length to count rows.
BATCH_BYTES = "4m"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return in_small_batches(spark.read.parquet(f"{root}/{name}.parquet"))


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand rows to Python workers in batches of ``BATCH_BYTES``."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df
