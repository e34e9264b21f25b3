"""Session settings and shared storage locations.

Jobs read every time in UTC and keep adaptive execution on, so that Spark can
coalesce small shuffles, split skewed join partitions and turn a join into a
broadcast join once the runtime size of a side is known.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Time zone: all source times are UTC.  Zstandard: the ids that fill most tables
# are hexadecimal text, which Snappy hardly shortens.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to a session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


_default_shared_dir: str | None = None


def use_default_shared_dir(path: str | None) -> None:
    """Name a folder to use when a session has no ``spark.checkpoint.dir`` (local runs only)."""
    global _default_shared_dir
    _default_shared_dir = path


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``).  Jobs never pick a machine-local
    folder on their own: on a cluster every executor must see the files.  For
    local runs a default can be named with ``use_default_shared_dir``.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = _default_shared_dir
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can read"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> str:
    """Write a DataFrame to a fresh folder under the shared folder and return the folder.

    Shuffle files are dropped when the write has ended, as nothing reads them
    again; otherwise those of all steps would pile up until the job is over.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once to a fresh folder under the shared folder and read it back.

    Used where one intermediate result feeds several later steps: the plan is
    computed a single time (``checkpoint()`` would compute it twice unless
    cached) and the lineage is cut, so a lost executor only re-reads files.
    """
    return df.sparkSession.read.parquet(store(df, name))


def run_concurrently(tasks: dict[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from several driver threads and return their results.

    Small writes are dominated by fixed per-job costs; submitting them
    together lets the scheduler overlap them.  Errors are raised after all
    tasks have finished.
    """
    results: dict[str, object] = {}
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        for name, future in futures.items():
            results[name] = future.result()
    return results
