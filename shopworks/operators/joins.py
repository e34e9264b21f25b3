"""Joins of a large fact table to a dimension when a few keys hold many facts.

A shuffle join sends all facts of one key to one task.  ``salted_join``
spreads the facts of a bounded set of hot keys over ``salts`` tasks: each
such fact gets a salt from a hash of other columns, and the dimension rows of
the hot keys are repeated once per salt.  Other keys join as usual (salt 0).
The hot-key set is small by construction (keys with at least a given share of
the rows), so it is broadcast to tag the facts without a shuffle, and the
repeated dimension rows add at most ``len(hot_keys) * salts`` rows.  Facts
with a NULL key match nothing and are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
# Salts of facts without a key, which have no partner to be repeated.
NULL_SALTS = 1 << 20


def top_keys(df: DataFrame, key: str, weight: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest weight (a bounded, broadcastable list)."""
    return df.where(F.col(key).isNotNull() & F.col(weight).isNotNull()).orderBy(F.desc(weight)).limit(k).select(key)


def hot_keys(df: DataFrame, key: str, weight: str, share: float = 0.001) -> DataFrame:
    """The keys that hold at least ``share`` of the total weight: never more than ``1 / share`` of them.

    ``df`` has one row per key.
    """
    total = df.agg(F.sum(weight)).scalar()
    return df.where(F.col(key).isNotNull() & (F.col(weight) >= total * F.lit(share))).select(key)


def key_salt(key: str, is_hot: str, spread_by: Sequence[str], salts: int) -> Column:
    """Salt of a fact: a hash of other columns for hot and NULL keys, 0 for the others."""
    spread = F.xxhash64(*spread_by)
    salt = F.when(F.col(key).isNull(), F.pmod(spread, F.lit(NULL_SALTS))).when(F.col(is_hot), F.pmod(spread, F.lit(salts)))
    return salt.otherwise(F.lit(0)).cast("int")


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    hot_keys: DataFrame,
    spread_by: Sequence[str],
    salts: int = 32,
    how: str = "left",
) -> DataFrame:
    """``facts`` joined to ``dim`` on ``key``, with the facts of ``hot_keys`` spread over ``salts`` tasks.

    ``hot_keys`` must be a bounded list (for example from the function ``hot_keys``);
    ``spread_by`` are fact columns hashed to pick a salt.  The result equals
    ``facts.join(dim, key, how)`` for ``how`` in ('left', 'inner').
    """
    hot = F.broadcast(hot_keys.select(F.col(key).alias("_hot_key")).distinct().withColumn("_is_hot", F.lit(True)))
    tagged = facts.join(hot, facts[key] == hot["_hot_key"], "left").drop("_hot_key")
    salted_facts = tagged.withColumn(SALT, key_salt(key, "_is_hot", spread_by, salts)).drop("_is_hot")
    dim_tagged = dim.join(hot, dim[key] == hot["_hot_key"], "left").drop("_hot_key")
    copies = F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim_tagged.select("*", F.explode(copies).alias(SALT)).drop("_is_hot")
    return salted_facts.join(salted_dim, [key, SALT], how).drop(SALT)
