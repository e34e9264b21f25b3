"""The incremental customer table and its type-2 history.

A customer table keyed by the hash of (customer_id, customer_email) is loaded
run by run from weekly loyalty extracts.  One run:

1. hashes the key,
2. keeps rows strictly newer than the table's latest sign-up date (all rows
   when the table is empty; NULL dates never pass),
3. keeps per key the row with the earliest sign-up date (NULL last),
4. upserts the kept rows by key; nothing is deleted.

``int_customers`` performs one run on DataFrames.  ``CustomerLoads`` replays
many extracts at once into a change log whose manifest names every committed
run, so a stopped job resumes at the first uncommitted extract.  The table after any run is the latest
change per key, and the type-2 history of the table is built from the same
log.

Replaying runs without rewriting the table each time relies on one fact: the
table's latest sign-up date after run k is max(previous latest, latest date
among run k's kept rows), because a kept row is always newer than every row
it replaces.  The per-run thresholds are therefore a fold over one value per
extract.  They are found by a fixpoint: guess the thresholds, compute every
run's result in one Spark job, redo the fold on those few values, and repeat
from the first wrong run until the guess holds (one round is typical).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.functions.keys import surrogate_key
from shopworks.operators.history import history_from_changes
from shopworks.operators.incremental import merge_upsert
from shopworks.operators.ranking import first_per_key

KEY = "customer_surrogate_key"
SIGNUP = "customer_signup_at"
RUN_TIME = "extracted_at"
RUN_ID = "run_id"
CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_name",
    "customer_email",
    "customer_country_code",
    SIGNUP,
    KEY,
]
# Rows of the change log as stored, and entries of its manifest.
CHANGES = (
    "customer_id string, customer_name string, customer_email string, customer_country_code string, "
    f"{SIGNUP} date, {KEY} string, {RUN_TIME} timestamp, commit string, {RUN_ID} string"
)
MANIFEST = f"{RUN_TIME} timestamp, number long, commit string, latest date, content string"


def with_customer_key(df: DataFrame) -> DataFrame:
    """Add the hashed key of (customer_id, customer_email); the email is used exactly as given."""
    return df.withColumn(KEY, surrogate_key("customer_id", "customer_email"))


def earliest_per_key(df: DataFrame, key=(KEY,)) -> DataFrame:
    return first_per_key(df, list(key), [(SIGNUP, "asc_nulls_last")])


def int_customers(batch: DataFrame, target: DataFrame | None = None, full_refresh: bool = False) -> DataFrame:
    """One run of the customer table: hash, filter by high-water mark, keep the earliest row per key, merge.

    With ``full_refresh`` (or no target) the target is ignored and every
    batch row passes the filter.
    """
    hashed = with_customer_key(batch).select(*CUSTOMER_COLUMNS)
    if target is None or full_refresh:
        return earliest_per_key(hashed)
    stats = target.agg(F.max(SIGNUP).alias("m"), F.count(F.lit(1)).alias("n"))
    mark, rows = stats.select("m").scalar(), stats.select("n").scalar()
    kept = hashed.where((rows == F.lit(0)) | (F.col(SIGNUP) > mark))
    return merge_upsert(target.select(*CUSTOMER_COLUMNS), earliest_per_key(kept), KEY)


def _run_id(col: str = RUN_TIME):
    return F.date_format(F.col(col), "yyyyMMdd'T'HHmmss")


class CustomerLoads:
    """Replay weekly extracts into a change log under ``state_dir``.

    Each call of ``run`` writes the kept rows of all pending extracts to a new
    folder ``changes/commit=<id>``, partitioned by ``run_id`` (the extract
    time), and then adds one entry per extract to ``manifest``, in a single
    file.  Only rows that the manifest names belong to the log, so a load that
    stops midway leaves the table as it was.  The next load resumes at the
    first extract that has no entry, or whose rows are no longer those that
    were loaded, and repeats all later ones, which must still be at hand.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.changes_path = f"{state_dir.rstrip('/')}/changes"
        self.manifest_path = f"{state_dir.rstrip('/')}/manifest"

    # -- committed state -------------------------------------------------------------------
    def entries(self) -> dict:
        """The manifest's newest entry of each extract, by extract time (one row per extract)."""
        try:
            rows = self.spark.read.schema(MANIFEST).parquet(self.manifest_path).collect()
        except AnalysisException as err:  # no run committed yet
            if err.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        return {row[RUN_TIME]: row for row in sorted(rows, key=lambda row: (row["number"], row["commit"]))}

    def committed(self) -> DataFrame | None:
        """The change log: kept rows of every committed extract; None before the first."""
        entries = self.entries()
        if not entries:
            return None
        named = self.spark.createDataFrame([(t, row["commit"]) for t, row in entries.items()], f"{RUN_TIME} timestamp, commit string")
        changes = self.spark.read.schema(CHANGES).parquet(self.changes_path)
        return changes.join(F.broadcast(named), [RUN_TIME, "commit"]).select(*CUSTOMER_COLUMNS, RUN_TIME, RUN_ID)

    # -- planning ----------------------------------------------------------------------------
    @staticmethod
    def _fold(runs, results, start_mark, start_nonempty):
        """Thresholds per run from per-run results: (run, keep_all, threshold) for each run."""
        plan, mark, nonempty = [], start_mark, start_nonempty
        for run in runs:
            keep_all = not nonempty
            plan.append((run, keep_all, mark))
            r = results.get(run)
            if keep_all:
                mark, nonempty = r, True
            elif r is not None and mark is not None:
                mark = max(mark, r)
        return plan

    def _kept(self, hashed: DataFrame, plan) -> DataFrame:
        # The plan has one row per extract (bounded by the number of loads, not by data size).
        frame = self.spark.createDataFrame(plan, f"{RUN_TIME} timestamp, _keep_all boolean, _mark date")
        joined = hashed.where(F.col(RUN_TIME) >= F.lit(plan[0][0])).join(F.broadcast(frame), RUN_TIME, "inner")
        passed = joined.where(F.col("_keep_all") | (F.col(SIGNUP) > F.col("_mark"))).drop("_keep_all", "_mark")
        return earliest_per_key(passed, (RUN_TIME, KEY))

    def plan_runs(self, hashed: DataFrame, latest: dict, start_mark, start_nonempty: bool):
        """Threshold and result of each pending run (see the module notes).

        ``latest`` holds each run's latest sign-up date, the first guess of its
        result.  A pass computes the runs from the first one whose threshold
        changed; that one is then settled, so the passes come to an end.
        """
        runs, results = sorted(latest), dict(latest)
        plan = self._fold(runs, results, start_mark, start_nonempty)
        first = 0
        while first < len(runs):
            kept = self._kept(hashed, plan[first:]).groupBy(RUN_TIME).agg(F.max(SIGNUP).alias("r")).collect()
            results.update(dict.fromkeys(runs[first:]) | {row[RUN_TIME]: row["r"] for row in kept})
            new_plan = self._fold(runs, results, start_mark, start_nonempty)
            first = next((i for i, (old, new) in enumerate(zip(plan, new_plan)) if old != new), len(runs))
            plan = new_plan
        return plan, results

    # -- running -----------------------------------------------------------------------------
    def run(self, extracts: DataFrame) -> DataFrame | None:
        """Commit every extract from the first uncommitted one on; return the change log."""
        hashed = with_customer_key(extracts).select(*CUSTOMER_COLUMNS, RUN_TIME).where(F.col(RUN_TIME).isNotNull())
        content = F.sum(F.xxhash64(*CUSTOMER_COLUMNS).cast("decimal(20,0)")).cast("string")
        found = hashed.groupBy(RUN_TIME).agg(
            F.max(SIGNUP).alias("latest"), F.concat_ws(":", F.count(F.lit(1)), content).alias("content")
        )
        found = {row[RUN_TIME]: row for row in found.collect()}  # one row per extract
        entries = self.entries()
        changed = [t for t, row in found.items() if t not in entries or entries[t]["content"] != row["content"]]
        if not changed:
            return self.committed()
        start = min(changed)
        before = [row["latest"] for t, row in entries.items() if t < start]
        mark = max((x for x in before if x is not None), default=None)
        pending = {t: row["latest"] for t, row in found.items() if t >= start}
        plan, results = self.plan_runs(hashed, pending, mark, bool(before))
        commit = f"c-{uuid.uuid4().hex}"
        # Range-partition on (run, key): the backlog run can be far larger than
        # the weekly ones, and this spreads it over several writers.
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        changes = self._kept(hashed, plan).withColumn(RUN_ID, _run_id())
        changes.repartitionByRange(n, RUN_ID, KEY).write.partitionBy(RUN_ID).parquet(f"{self.changes_path}/commit={commit}")
        number = 1 + max((row["number"] for row in entries.values()), default=0)
        self._record([(t, number, commit, results[t], found[t]["content"]) for t in sorted(pending)])
        return self.committed()

    def _record(self, entries: list[tuple]) -> None:
        """Add entries to the manifest; from then on their rows count."""
        self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(self.manifest_path)


def table_from_changes(changes: DataFrame, as_of=None) -> DataFrame:
    """The customer table after the last run (or the last run at or before ``as_of``)."""
    if as_of is not None:
        changes = changes.where(F.col(RUN_TIME) <= F.lit(as_of).cast("timestamp"))
    latest = first_per_key(changes.select(*CUSTOMER_COLUMNS, RUN_TIME), [KEY], [(RUN_TIME, "desc")])
    return latest.select(*CUSTOMER_COLUMNS)


def history_of_changes(changes: DataFrame, check_cols=(SIGNUP,)) -> DataFrame:
    """Type-2 history of the customer table over all runs, tracking the check columns."""
    return history_from_changes(changes.select(*CUSTOMER_COLUMNS, RUN_TIME), [KEY], list(check_cols), RUN_TIME)


class CustomerHistory:
    """The persisted type-2 history of the customer table, kept in step with the change log.

    Each update writes a new version folder named after the last run it
    covers (``state_dir/v=<run_id>``).  Only runs newer than that are applied,
    through ``update_history``, so a rerun with nothing new writes nothing
    and returns the same rows.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.base = state_dir.rstrip("/")

    def _versions(self) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.base)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        committed = [
            n for n in names
            if n.startswith("v=") and fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{n}/_SUCCESS"))
        ]
        return sorted(committed)

    def current(self) -> DataFrame | None:
        versions = self._versions()
        return self.spark.read.parquet(f"{self.base}/{versions[-1]}") if versions else None

    def update(self, changes: DataFrame, check_cols=(SIGNUP,)) -> DataFrame:
        """Apply the committed runs not yet in the history; return the persisted history."""
        from shopworks.operators.history import update_history

        changes = changes.select(*CUSTOMER_COLUMNS, RUN_TIME, RUN_ID)
        versions = self._versions()
        last = versions[-1][2:] if versions else None
        pending = changes.where(F.col(RUN_ID) > F.lit(last)) if last else changes
        newest = pending.agg(F.max(RUN_ID)).first()[0]
        if newest is None:
            return self.current()
        pending = pending.drop(RUN_ID)
        if last is None:
            history = history_from_changes(pending, [KEY], list(check_cols), RUN_TIME)
        else:
            history = update_history(self.current(), pending, KEY, list(check_cols), RUN_TIME)
        history.write.mode("errorifexists").parquet(f"{self.base}/v={newest}")
        return self.current()
