"""Stream customer posts into the staged posts table.

The raw posts are read as an append-only file stream, staged with the same
projection as the batch model, and appended by Spark's file sink.  The sink
records every committed file in its metadata log and the checkpoint records
progress, so each input row lands exactly once however often the stream is
stopped and restarted.  No watermark is needed: nothing is aggregated, and
old posts are kept as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopworks.plans.staging import stg_tweets
from shopworks.sources.schemas import SOURCE_SCHEMAS


class TweetStream:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        base = state_dir.rstrip("/")
        self.table_path = f"{base}/stg_tweets"
        self.checkpoint = f"{base}/checkpoint"

    def start(
        self,
        source_dir: str,
        file_glob: str | None = None,
        max_files_per_trigger: int | None = None,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS["tweets"])
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        writer = (
            stg_tweets(reader.parquet(source_dir))
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.table_path)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
        return writer.start()

    def table(self) -> DataFrame:
        """The staged posts committed so far (read through the sink's metadata log)."""
        return self.spark.read.parquet(self.table_path)
