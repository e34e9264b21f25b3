"""Jobs over the weekly customer extracts: loads, one incremental run and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.jobs._common import sources, state_dir
from shopworks.operators.history import VALID_FROM, VALID_TO, snapshot_as_of as _as_of, snapshot_check as _check
from shopworks.operators.ranking import first_per_key
from shopworks.plans import customer_loads as C
from shopworks.session import new_run_dir
from shopworks.sources.schemas import PROFILE_SCHEMA
from shopworks.sources.sinks import write_partitioned

# Extracts before this time form the target of the single incremental run.
RUN_SPLIT = "2024-01-01 00:00:00"
# Time at which the history is read back.
HISTORY_AS_OF = "2024-06-30 00:00:00"
# The two snapshot times of the type-2 history step.
SNAPSHOT_FIRST = "2024-01-01 00:00:00"
SNAPSHOT_SECOND = "2025-03-01 00:00:00"
SNAPSHOT_CHECK_COLUMNS = ["customer_email", "customer_country_code"]
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields if f.name != "extracted_at"]


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return sources(spark, root).profiles()


def _load_all(spark: SparkSession, root: str, state: str) -> DataFrame:
    loads = C.CustomerLoads(spark, state)
    return loads.run(_profiles(spark, root))


def merge_customer_loads(spark: SparkSession, root: str) -> DataFrame:
    """Run the customer merge once per weekly extract and return the final table.

    The change log is kept in one folder per source location, so a later call
    loads only what the earlier ones did not commit.  The final table is
    written to a fresh folder, partitioned by sign-up day and sorted by key.
    """
    changes = _load_all(spark, root, state_dir(spark, "customer_loads", root))
    if changes is None:  # no extracts
        return spark.createDataFrame([], C.CHANGES).select(*C.CUSTOMER_COLUMNS)
    table = C.table_from_changes(changes)
    path = new_run_dir(spark, "customers")
    write_partitioned(table, path, C.SIGNUP, [C.KEY], grain="day")
    return spark.read.schema(table.schema).parquet(path).select(*C.CUSTOMER_COLUMNS)


def int_customers(spark: SparkSession, root: str) -> DataFrame:
    """One incremental run: extracts from 2024 on, as one batch, onto the table built from earlier ones."""
    profiles = _profiles(spark, root)
    split = F.lit(RUN_SPLIT).cast("timestamp")
    state = new_run_dir(spark, "customer_loads")
    target = C.table_from_changes(C.CustomerLoads(spark, state).run(profiles.where(F.col("extracted_at") < split)))
    batch = profiles.where(F.col("extracted_at") >= split).select(*PROFILE_COLUMNS)
    return C.int_customers(batch, target)


def snapshot_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of the customer table over all runs, tracking the sign-up date.

    The loads are committed to the change log, then the persisted history is
    brought up to the last committed run and read back.
    """
    state = new_run_dir(spark, "customer_history")
    changes = _load_all(spark, root, f"{state}/loads")
    return C.CustomerHistory(spark, f"{state}/history").update(changes)


def snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows valid at mid-2024 according to the history."""
    return _as_of(snapshot_customer_history(spark, root), HISTORY_AS_OF)


def latest_profiles(profiles: DataFrame, as_of) -> DataFrame:
    """Each customer's row from their latest extract up to ``as_of`` (smallest email first on ties)."""
    upto = profiles.where(F.col("extracted_at") <= F.lit(as_of).cast("timestamp"))
    best = first_per_key(upto, ["customer_id"], [("extracted_at", "desc"), ("customer_email", "asc_nulls_last")])
    return best.select(*PROFILE_COLUMNS)


def snapshot_check(spark: SparkSession, root: str) -> DataFrame:
    """One history step keyed by customer id: the state at the start of 2024, updated with March 2025."""
    profiles = _profiles(spark, root)
    first = latest_profiles(profiles, SNAPSHOT_FIRST).select(
        *PROFILE_COLUMNS,
        F.lit(SNAPSHOT_FIRST).cast("timestamp").alias(VALID_FROM),
        F.lit(None).cast("timestamp").alias(VALID_TO),
    )
    second = latest_profiles(profiles, SNAPSHOT_SECOND)
    return _check(first, second, "customer_id", SNAPSHOT_CHECK_COLUMNS, SNAPSHOT_SECOND)
