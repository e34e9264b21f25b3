"""Stream saved customer profiles into a history of countries.

A micro-batch stores the saves that count and writes the whole history of its customers again, from their saves
of this and all earlier batches.  So a save that is recorded late takes its place by the time from which it holds,
wherever that falls.  Each batch has folders of its own and reads only those of earlier batches, so a replayed
batch writes the same rows again; a customer's history is that of the last batch in which they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopworks.operators.history import VALID_FROM, VALID_TO, history_from_changes
from shopworks.sources.schemas import CHANGE_SCHEMA

COUNTRY = "customer_country_code"
SAVES = f"customer_id string, changed_at timestamp, change_seq bigint, {COUNTRY} string"
VERSIONS = f"customer_id string, {COUNTRY} string, {VALID_FROM} timestamp, {VALID_TO} timestamp"


def saves_that_count(saves: DataFrame) -> DataFrame:
    """Of a customer's saves that hold from the same time, the one recorded last."""
    last = F.max(F.struct("change_seq", COUNTRY)).alias("last")
    return saves.groupBy("customer_id", "changed_at").agg(last).select("customer_id", "changed_at", "last.*")


def country_versions(saves: DataFrame) -> DataFrame:
    """The versions of each customer; neighbours with the same code (NULL is a code) are one version."""
    changes = saves_that_count(saves).drop("change_seq")
    return history_from_changes(changes, "customer_id", [COUNTRY], "changed_at")


class CountryHistoryStream:
    """Keeps the history below ``state_dir``, with the checkpoint that lets a later start continue."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.history_path, self.saves_path = f"{state_dir}/versions", f"{state_dir}/saves"
        self.checkpoint = f"{state_dir}/progress"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{self.saves_path}/batch_id={batch_id}"
        saves_that_count(batch).write.mode("overwrite").parquet(own)
        saves = new = spark.read.schema(SAVES).parquet(own)
        if batch_id:
            stored = spark.read.schema(f"{SAVES}, batch_id bigint").parquet(self.saves_path)
            earlier = stored.where(F.col("batch_id") < batch_id).drop("batch_id")
            concerned = new.select(F.col("customer_id").alias("_customer"))
            saves = new.unionByName(earlier.join(concerned, F.col("customer_id").eqNullSafe(F.col("_customer")), "left_semi"))
        country_versions(saves).write.mode("overwrite").parquet(f"{self.history_path}/batch_id={batch_id}")

    def start(self, source_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Consume the files of ``source_dir`` that no earlier start has committed, then stop."""
        reader = self.spark.readStream.schema(CHANGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        saves = reader.parquet(source_dir).withColumn(COUNTRY, F.upper(COUNTRY))
        return (
            saves.writeStream.foreachBatch(self._write_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def history(self) -> DataFrame:
        """One row per customer and version, [valid_from, valid_to); the last version is open."""
        stored = self.spark.read.schema(f"{VERSIONS}, batch_id bigint").parquet(self.history_path)
        latest = F.max("batch_id").over(Window.partitionBy("customer_id"))
        return stored.withColumn("latest", latest).where("batch_id = latest").drop("batch_id", "latest")
