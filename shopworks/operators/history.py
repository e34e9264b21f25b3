"""Type-2 history: row versions with a validity interval [valid_from, valid_to).

``snapshot_check`` applies one snapshot of the current rows to a history.
``history_from_changes`` builds the same history in one pass from a log of
keyed changes, which is what replaying many snapshot runs amounts to.
``snapshot_as_of`` reads the versions valid at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopworks.operators.joins import key_salt

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def snapshot_check(
    history: DataFrame,
    current: DataFrame,
    key: Sequence[str] | str,
    check_cols: Sequence[str],
    as_of,
) -> DataFrame:
    """Apply the current rows to a type-2 history at time ``as_of``.

    A key without an open version opens one from ``as_of``.  A key whose open
    version differs in a check column (NULL equals NULL) has it closed at
    ``as_of`` and a new version opened.  Other changes are ignored and keys
    missing from ``current`` stay open.  Re-running with the same input and
    time changes nothing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ts = F.lit(as_of).cast("timestamp")
    data_cols = [c for c in history.columns if c not in (VALID_FROM, VALID_TO)]
    closed = history.where(F.col(VALID_TO).isNotNull())
    open_ = history.where(F.col(VALID_TO).isNull()).alias("o")
    cur = current.select(*data_cols).alias("c")
    cond = [F.col(f"o.{k}") == F.col(f"c.{k}") for k in keys]
    joined = open_.join(cur, cond, "full_outer")
    o_present = F.col(f"o.{VALID_FROM}").isNotNull()
    c_present = F.col(f"c.{keys[0]}").isNotNull()
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"c.{c}"))
    old_cols = [F.col(f"o.{c}").alias(c) for c in data_cols]
    new_cols = [F.col(f"c.{c}").alias(c) for c in data_cols]
    kept = joined.where(o_present & (~c_present | same)).select(*old_cols, F.col(f"o.{VALID_FROM}"), F.col(f"o.{VALID_TO}"))
    closing = joined.where(o_present & c_present & ~same).select(*old_cols, F.col(f"o.{VALID_FROM}"), ts.alias(VALID_TO))
    opening = joined.where(c_present & (~o_present | ~same)).select(
        *new_cols, ts.alias(VALID_FROM), F.lit(None).cast("timestamp").alias(VALID_TO)
    )
    return closed.unionByName(kept).unionByName(closing).unionByName(opening)


def history_from_changes(
    changes: DataFrame,
    key: Sequence[str] | str,
    check_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Type-2 history from a log with at most one change row per key and time.

    A key's first change opens a version; a later change whose check columns
    differ from the previous change (NULL equals NULL) closes the open version
    and opens a new one; other changes are ignored.  The window runs per key
    over that key's changes only, one per load at most.
    """
    keys = [key] if isinstance(key, str) else list(key)
    data_cols = [c for c in changes.columns if c != time_col]
    w = Window.partitionBy(*keys).orderBy(time_col)
    prev_differs = F.lit(False)
    for c in check_cols:
        prev_differs = prev_differs | ~F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    first = F.lag(F.lit(1)).over(w).isNull()
    flagged = changes.withColumn("_starts", first | prev_differs)
    starts = flagged.where(F.col("_starts")).drop("_starts")
    return starts.select(
        *data_cols,
        F.col(time_col).alias(VALID_FROM),
        F.lead(F.col(time_col)).over(w).alias(VALID_TO),
    )


def snapshot_as_of(history: DataFrame, ts) -> DataFrame:
    """Versions valid at ``ts``: valid_from <= ts and (valid_to is NULL or > ts)."""
    t = F.lit(ts).cast("timestamp")
    return history.where((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > t)))


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    key: Sequence[str] | str,
    time_col: str,
    hot_keys: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    salts: int = 32,
) -> DataFrame:
    """Attach to each fact the history version of its key valid at the fact's time.

    An equi-join on the key plus the interval predicate
    ``valid_from <= time < valid_to`` (open-ended when ``valid_to`` is NULL).
    A key has one version per load at most, so the join never fans out a
    fact beyond the key's version count before the interval filter.  Facts
    without a valid version keep NULL history columns.

    With ``hot_keys`` (a bounded list, single key only) the facts of those
    keys are spread over ``salts`` tasks by a hash of ``spread_by``, and the
    versions of those keys are repeated once per salt.  Facts without a key
    are spread over all tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if hot_keys is not None:
        if len(keys) != 1:
            raise ValueError("salting needs a single key column")
        hot = F.broadcast(hot_keys.select(F.col(keys[0]).alias("_hot_key")).distinct().withColumn("_is_hot", F.lit(True)))
        facts = (
            facts.join(hot, facts[keys[0]] == hot["_hot_key"], "left")
            .withColumn("_salt", key_salt(keys[0], "_is_hot", spread_by, salts))
            .drop("_hot_key", "_is_hot")
        )
        copies = F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        history = (
            history.join(hot, history[keys[0]] == hot["_hot_key"], "left")
            .select("*", F.explode(copies).alias("_salt"))
            .drop("_hot_key", "_is_hot")
        )
        keys = keys + ["_salt"]
    h = history.alias("h")
    f = facts.alias("f")
    cond = [F.col(f"f.{k}") == F.col(f"h.{k}") for k in keys]
    t = F.col(f"f.{time_col}")
    cond += [F.col(f"h.{VALID_FROM}") <= t, F.col(f"h.{VALID_TO}").isNull() | (t < F.col(f"h.{VALID_TO}"))]
    extra = [F.col(f"h.{c}") for c in history.columns if c not in keys and c not in facts.columns]
    out = f.join(h, cond, "left").select("f.*", *extra)
    return out.drop("_salt") if hot_keys is not None else out


def update_history(
    history: DataFrame,
    new_changes: DataFrame,
    key: Sequence[str] | str,
    check_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Extend a type-2 history with changes newer than everything it holds.

    Only keys that appear in ``new_changes`` are touched: their open version
    is replayed together with the new changes through
    ``history_from_changes``; closed versions and all other keys are kept as
    they are.  The result equals rebuilding the history from the full change
    log.  Changes are reduced to distinct keys before the anti join, so a
    busy key costs one row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    data_cols = [c for c in history.columns if c not in (VALID_FROM, VALID_TO)]
    touched = new_changes.select(*keys).distinct()
    untouched = history.join(touched, keys, "left_anti").select(*history.columns)
    affected = history.join(touched, keys, "left_semi")
    closed = affected.where(F.col(VALID_TO).isNotNull())
    reopened = affected.where(F.col(VALID_TO).isNull()).select(*data_cols, F.col(VALID_FROM).alias(time_col))
    replay = reopened.unionByName(new_changes.select(*data_cols, time_col))
    rebuilt = history_from_changes(replay, keys, check_cols, time_col).select(*history.columns)
    return untouched.unionByName(closed).unionByName(rebuilt)
