"""Customer loads and history against a plain, run-by-run Python replay."""

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopworks.operators.history import snapshot_check
from shopworks.plans import customer_loads as C
from tests.conftest import data_dir, rows

NULL = "_dbt_utils_surrogate_key_null_"
COLS = ["customer_id", "customer_name", "customer_email", "customer_country_code", "customer_signup_at"]


def key_of(r):
    return hashlib.md5(f"{r['customer_id'] or NULL}-{r['customer_email'] if r['customer_email'] is not None else NULL}".encode()).hexdigest()


def _order(r):
    parts = [(r["customer_signup_at"] is None, r["customer_signup_at"] or dt.date.min)]
    for c in COLS:
        v = r[c]
        parts.append((v is None, "" if v is None else v))
    return tuple(parts)


def replay(profile_rows):
    """Sequential reference: one run per extract, exactly as the load rules state."""
    by_run = {}
    for r in profile_rows:
        by_run.setdefault(r["extracted_at"], []).append(r)
    target, history, versions = {}, {}, []
    for t in sorted(by_run):
        batch = [dict(r, customer_surrogate_key=key_of(r)) for r in by_run[t]]
        if target:
            marks = [v["customer_signup_at"] for v in target.values() if v["customer_signup_at"] is not None]
            m = max(marks) if marks else None
            batch = [r for r in batch if m is not None and r["customer_signup_at"] is not None and r["customer_signup_at"] > m]
        best = {}
        for r in batch:
            k = r["customer_surrogate_key"]
            if k not in best or _order(r) < _order(best[k]):
                best[k] = r
        for k, r in best.items():
            target[k] = {c: r[c] for c in COLS + ["customer_surrogate_key"]}
        for k, r in target.items():  # history step on the sign-up date
            open_v = history.get(k)
            if open_v is None or open_v["customer_signup_at"] != r["customer_signup_at"]:
                if open_v is not None:
                    open_v["valid_to"] = t
                v = dict(r, valid_from=t, valid_to=None)
                versions.append(v)
                history[k] = v
    return list(target.values()), versions


def _as_rows(dicts, cols):
    return rows([tuple(d[c] for c in cols) for d in dicts])


def _profiles_with_traps(spark):
    """Made-up extracts where de-duplication within a run lowers the high-water mark."""
    t = [dt.datetime(2024, 1, d, 2) for d in (1, 8, 15, 22)]
    d = dt.date
    data = [
        ("a", "A", "a@x", "US", d(2023, 1, 1), t[0]),
        ("a", "A", "a@x", "US", d(2023, 6, 1), t[0]),  # same key: earliest wins, mark stays 2023-05-01
        ("b", "B", "b@x", "GB", d(2023, 5, 1), t[0]),
        ("c", "C", "c@x", "DE", d(2023, 5, 15), t[1]),  # passes 2023-05-01 only
        ("c", "C", "c@x", "DE", d(2023, 4, 1), t[1]),
        ("d", "D", None, None, None, t[1]),  # NULL date never passes
        ("e", "E", "e@x", "FR", d(2023, 5, 20), t[2]),
        ("e", "E", "e@x", "FR", d(2023, 7, 1), t[2]),
        ("a", "A2", "a@x", "US", d(2024, 1, 1), t[3]),  # replaces a, changes the sign-up date
        ("a", "A", "A@X ", "US", d(2024, 1, 2), t[3]),  # other email: another key
    ]
    schema = "customer_id string, customer_name string, customer_email string, customer_country_code string, customer_signup_at date, extracted_at timestamp"
    return spark.createDataFrame(data, schema)


@pytest.mark.parametrize("source", ["traps", "sf0.01"])
def test_loads_and_history_match_replay(spark, source):
    if source == "traps":
        profiles = _profiles_with_traps(spark)
    else:
        profiles = spark.read.parquet(os.path.join(data_dir(), "customer_profiles.parquet"))
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes = C.CustomerLoads(spark, state).run(profiles)
    final, versions = replay([r.asDict() for r in profiles.collect()])
    cols = COLS + ["customer_surrogate_key"]
    assert rows(C.table_from_changes(changes).select(*cols)) == _as_rows(final, cols)
    hcols = cols + ["valid_from", "valid_to"]
    assert rows(C.history_of_changes(changes).select(*hcols)) == _as_rows(versions, hcols)


def test_loads_resume_after_stop(spark):
    profiles = _profiles_with_traps(spark)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loads = C.CustomerLoads(spark, state)
    loads.run(profiles.where(F.col("extracted_at") < F.lit("2024-01-10").cast("timestamp")))
    loads.run(profiles)  # resumes at the first uncommitted extract
    loads.run(profiles)  # nothing pending: unchanged
    final, _ = replay([r.asDict() for r in profiles.collect()])
    cols = COLS + ["customer_surrogate_key"]
    assert rows(C.table_from_changes(loads.committed()).select(*cols)) == _as_rows(final, cols)


def test_int_customers_single_run(spark):
    d = dt.date
    target_rows = [("x", "X", "x@x", "US", d(2024, 1, 10))]
    schema = "customer_id string, customer_name string, customer_email string, customer_country_code string, customer_signup_at date"
    target = C.with_customer_key(spark.createDataFrame(target_rows, schema)).select(*C.CUSTOMER_COLUMNS)
    batch = spark.createDataFrame(
        [("k", "K", "k@x", "US", d(2024, 1, 9)), ("k", "K", "k@x", "US", d(2024, 1, 10)),
         ("k", "K", "k@x", "US", d(2024, 1, 11)), ("k", "K", "k@x", "US", d(2024, 1, 12)),
         ("n", "N", "n@x", "US", None)], schema)
    out = C.int_customers(batch, target).collect()
    assert sorted((r.customer_id, r.customer_signup_at) for r in out) == [("k", d(2024, 1, 11)), ("x", d(2024, 1, 10))]
    refreshed = C.int_customers(batch, target, full_refresh=True).collect()
    assert sorted((r.customer_id, r.customer_signup_at) for r in refreshed) == [("k", d(2024, 1, 9)), ("n", None)]
    empty = target.where(F.lit(False))
    assert len(C.int_customers(batch, empty).collect()) == 2


def test_snapshot_check_step(spark):
    schema = "id string, name string, email string, valid_from timestamp, valid_to timestamp"
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    history = spark.createDataFrame(
        [("A", "a", "a@x", t1, None), ("B", "b", "b@x", t1, None), ("C", "c", None, t1, None)], schema
    )
    current = spark.createDataFrame([("A", "a", "a2@x"), ("B", "b-renamed", "b@x"), ("D", "d", "d@x")],
                                    "id string, name string, email string")
    out = snapshot_check(history, current, "id", ["email"], t2)
    got = rows(out)
    assert got == rows([
        ("A", "a", "a2@x", t2, None), ("A", "a", "a@x", t1, t2), ("B", "b", "b@x", t1, None),
        ("C", "c", None, t1, None), ("D", "d", "d@x", t2, None),
    ])
    again = snapshot_check(out, current, "id", ["email"], t2)
    assert rows(again) == got


def test_history_updated_incrementally_equals_full_rebuild(spark):
    from shopworks.operators.history import update_history

    profiles = spark.read.parquet(os.path.join(data_dir("sf0.001"), "customer_profiles.parquet"))
    changes = C.CustomerLoads(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")).run(profiles)
    changes = changes.select(*C.CUSTOMER_COLUMNS, C.RUN_TIME)
    runs = sorted(r[0] for r in changes.select(C.RUN_TIME).distinct().collect())
    split = runs[len(runs) // 2]
    first = C.history_of_changes(changes.where(F.col(C.RUN_TIME) <= F.lit(split)))
    later = changes.where(F.col(C.RUN_TIME) > F.lit(split))
    updated = update_history(first, later, C.KEY, [C.SIGNUP], C.RUN_TIME)
    assert rows(updated) == rows(C.history_of_changes(changes).select(*updated.columns))


def test_persisted_history_follows_the_loads(spark):
    profiles = spark.read.parquet(os.path.join(data_dir("sf0.001"), "customer_profiles.parquet"))
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loads = C.CustomerLoads(spark, f"{state}/loads")
    history = C.CustomerHistory(spark, f"{state}/history")
    split = F.lit("2024-01-01").cast("timestamp")
    history.update(loads.run(profiles.where(F.col("extracted_at") < split)))
    first = rows(history.current())
    assert rows(history.update(loads.run(profiles.where(F.col("extracted_at") < split)))) == first  # rerun: same
    final = history.update(loads.run(profiles))
    full = C.history_of_changes(loads.committed())
    assert rows(final) == rows(full.select(*final.columns))


def _full_table(spark, profiles):
    loads = C.CustomerLoads(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return sorted(map(str, C.table_from_changes(loads.run(profiles)).collect()))


def test_load_stopped_before_its_manifest_entry_is_repeated(spark, monkeypatch):
    profiles = _profiles_with_traps(spark)
    times = sorted(row[0] for row in profiles.select(C.RUN_TIME).distinct().collect())
    loads = C.CustomerLoads(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    loads.run(profiles.where(F.col(C.RUN_TIME) <= F.lit(times[1])))

    def stop(entries):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(loads, "_record", stop)
        with pytest.raises(RuntimeError):
            loads.run(profiles)
    assert sorted(loads.entries()) == times[:2]
    assert sorted(map(str, C.table_from_changes(loads.run(profiles)).collect())) == _full_table(spark, profiles)


def test_lost_earlier_extract_is_loaded_again(spark):
    profiles = _profiles_with_traps(spark)
    whole = C.CustomerLoads(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = whole.run(profiles).agg(F.min(C.RUN_TIME)).first()[0]
    # The same state without the first extract's rows and manifest entry.
    broken = C.CustomerLoads(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    stored = spark.read.schema(C.CHANGES).parquet(whole.changes_path).where(F.col(C.RUN_TIME) > F.lit(first))
    stored.write.partitionBy("commit", C.RUN_ID).parquet(broken.changes_path)
    broken._record([tuple(row) for time, row in whole.entries().items() if time > first])
    assert sorted(map(str, C.table_from_changes(broken.run(profiles)).collect())) == _full_table(spark, profiles)


def test_load_without_new_extracts_writes_nothing(spark):
    profiles = _profiles_with_traps(spark)
    loads = C.CustomerLoads(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    loads.run(profiles)
    before = loads.entries()
    loads.run(profiles)
    assert loads.entries() == before
