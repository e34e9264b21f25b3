"""Hashed keys built from several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a hashed key, so that (a, NULL),
# (NULL, a) and (a, '') all hash differently.  It must equal the value used by
# existing warehouses for keys to match.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by '-', NULL parts replaced."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(SURROGATE_NULL))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def row_id(*key_cols: Column | str) -> Column:
    """A stable id for rows that lack one, hashed from the columns that identify them.

    Unlike a random uuid, the same row gets the same id on every run and a
    recomputed partition after a lost executor gives the same ids.
    """
    return surrogate_key(*key_cols)
