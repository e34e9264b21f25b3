"""Seeds: small, versioned CSV lookups loaded as tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEED_DIR = Path(__file__).with_name("seeds")

CURRENCY_SCHEMA = T.StructType(
    [T.StructField("currency_code", T.StringType(), False), T.StructField("currency_text", T.StringType(), True)]
)


def seed_path(name: str) -> str:
    """Location of a seed shipped with the package (copy it to shared storage on a cluster)."""
    return str(SEED_DIR / f"{name}.csv")


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV lookup with a header line using its declared schema."""
    return spark.read.schema(schema).options(header="true", mode="FAILFAST").csv(path)
