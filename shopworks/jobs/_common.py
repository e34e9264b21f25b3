"""Shared setup for the jobs."""

from __future__ import annotations

import hashlib

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shopworks.session import configure, shared_dir
from shopworks.sources.read import Sources


def sources(spark: SparkSession, root: str) -> Sources:
    """Typed handles on the raw tables under ``root``, with the session configured."""
    configure(spark)
    return Sources(spark, root)


def location_key(root: str) -> str:
    """A short name for a source location, for state that a job keeps between calls."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def state_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder below the shared one in which a job keeps its state for a source location."""
    return f"{shared_dir(spark)}/{job}/{location_key(root)}"


def file_stamps(spark: SparkSession, *patterns: str) -> dict[str, str]:
    """Size and time of change of every data file that the patterns name, directly or in a folder."""
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def files(status, fs) -> Iterator:
        if status.getPath().getName().startswith(("_", ".")):
            return
        if status.isFile():
            yield status
        else:
            for inner in fs.listStatus(status.getPath()):
                yield from files(inner, fs)

    stamps = {}
    for pattern in patterns:
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        fs = path.getFileSystem(conf)
        for found in fs.globStatus(path) or []:
            stamps |= {f.getPath().toString(): f"{f.getLen()}:{f.getModificationTime()}" for f in files(found, fs)}
    return stamps


def stream_dir(spark: SparkSession, job: str, root: str, pattern: str) -> str:
    """The state folder of a stream over the files that ``pattern`` names.

    Spark's file stream knows files by their path alone.  New files continue the stream; if a file that an
    earlier call saw has another size or time now, the stream begins anew in a folder of its own.
    """
    base = state_dir(spark, job, root)
    seen_path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/files")
    known = seen_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(seen_path)
    schema = "generation int, path string, stamp string"
    seen = spark.read.schema(schema).parquet(f"{base}/files") if known else spark.createDataFrame([], schema)
    generation = seen.agg(F.max("generation")).first()[0] or 0
    before = {x["path"]: x["stamp"] for x in seen.where(F.col("generation") == generation).collect()}  # one row per file
    now = file_stamps(spark, pattern)
    if any(before.get(path, stamp) != stamp for path, stamp in now.items()):
        generation, before = generation + 1, {}
    new = [(generation, path, stamp) for path, stamp in now.items() if path not in before]
    if new:
        spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(f"{base}/files")
    return f"{base}/{generation}"
