"""Stream the order feed into an orders table upserted by order id.

Each micro-batch is parsed and validated (see ``shopworks.sources.feed``).
Valid orders go to a change log and invalid deliveries to a quarantine, both
in a folder named after the batch id and written in overwrite mode: when
Spark replays a batch after a failure or restart, it rewrites the same folder
instead of adding rows twice.  Progress is tracked in the checkpoint folder,
so a restarted stream continues after the last committed batch.

The orders table is the latest delivery of each id (greatest ``feed_seq``)
over the change log.  It is resolved with an aggregate, which Spark computes
partially per task, so an id delivered many times costs one row per task.
``compact`` folds the log into a snapshot so reads stay proportional to the
table plus recent batches.  Late orders and orders dated after their arrival
are kept as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopworks.operators.ranking import first_per_key
from shopworks.sources.feed import ORDER_FIELDS, parse_order_feed
from shopworks.sources.schemas import FEED_SCHEMA


class OrderFeedStream:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        base = state_dir.rstrip("/")
        self.log_path = f"{base}/order_changes"
        self.quarantine_path = f"{base}/quarantine"
        self.checkpoint = f"{base}/checkpoint"
        self.snapshot_path = f"{base}/order_snapshots"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_order_feed(batch).persist()
        valid = parsed.where("reject_reason IS NULL").select(*ORDER_FIELDS, "feed_seq")
        rejected = parsed.where("reject_reason IS NOT NULL").select("feed_seq", "payload", "reject_reason")
        valid.write.mode("overwrite").parquet(f"{self.log_path}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
        parsed.unpersist()

    def start(
        self,
        source_dir: str,
        file_glob: str | None = None,
        max_files_per_trigger: int | None = None,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Start consuming feed files from ``source_dir`` (optionally only names matching ``file_glob``)."""
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        writer = (
            reader.parquet(source_dir)
            .writeStream.foreachBatch(self._write_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
        return writer.start()

    def _log(self) -> DataFrame:
        return self.spark.read.parquet(self.log_path).select(*ORDER_FIELDS, "feed_seq", "batch_id")

    def _snapshots(self) -> list[int]:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.snapshot_path)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.snapshot_path}/{name}/_SUCCESS")):
                found.append(int(name[len("upto="):]))
        return sorted(found)

    def orders(self) -> DataFrame:
        """The orders table: one row per id, from its delivery with the greatest feed_seq.

        Reads the latest compacted snapshot plus the batches logged after it.
        """
        snapshots = self._snapshots()
        log = self._log()
        if snapshots:
            upto = snapshots[-1]
            snapshot = self.spark.read.parquet(f"{self.snapshot_path}/upto={upto}")
            log = snapshot.unionByName(log.where(log["batch_id"] > upto).drop("batch_id"))
        else:
            log = log.drop("batch_id")
        return first_per_key(log, ["id"], [("feed_seq", "desc")])

    def compact(self) -> int | None:
        """Fold the logged batches into a snapshot of the orders table; returns the last batch folded.

        The snapshot goes to a new folder named after that batch, so a
        compaction that fails leaves the previous state readable, and reads
        afterwards only scan the snapshot and newer batches.
        """
        last = self._log().agg({"batch_id": "max"}).first()[0]
        if last is None or (self._snapshots() and self._snapshots()[-1] >= last):
            return None
        current = self.orders()
        current.write.mode("overwrite").parquet(f"{self.snapshot_path}/upto={last}")
        return last

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)
