"""Enforce a declared schema on landing rows.

Every input row gives one output row with typed values and ``reject_reason``.
A value that cannot take its declared type becomes NULL and adds
``'COLUMN: not TYPE'`` to the reason; a NULL required field adds
``'COLUMN: required'``.  Reasons are listed in column order, joined by '; '.
All of it is one projection, so it runs in a single pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REASON = "reject_reason"


def _type_name(t: T.DataType) -> str:
    return t.simpleString()


def _typed(value: Column, source_type: T.DataType, target: T.DataType) -> Column:
    if source_type == target:
        return value
    if isinstance(target, T.BooleanType) and isinstance(source_type, T.StringType):
        return F.lower(F.trim(value)).try_cast(target)
    return value.try_cast(target)


def normalize_product_type(col: Column | str) -> Column:
    """Text after the last '.', lower-cased: 'ItemType.JAFFLE' -> 'jaffle'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.substring_index(c, ".", -1))


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns plus ``reject_reason`` (NULL for a valid row)."""
    present = {f.name: f.dataType for f in df.schema.fields}
    typed, reasons = [], []
    for field in schema.fields:
        if field.name in present:
            raw = F.col(field.name)
            value = _typed(raw, present[field.name], field.dataType)
            cast_failed = raw.isNotNull() & value.isNull()
        else:
            raw = F.lit(None)
            value = F.lit(None).cast(field.dataType)
            cast_failed = F.lit(False)
        if not field.nullable:
            reasons.append(F.when(value.isNull() & ~cast_failed, F.lit(f"{field.name}: required")))
        reasons.append(F.when(cast_failed, F.lit(f"{field.name}: not {_type_name(field.dataType)}")))
        typed.append(value.alias(field.name))
    reason = F.array_join(F.array_compact(F.array(*reasons)), "; ")
    out = df.select(*typed, F.nullif(reason, F.lit("")).alias(REASON))
    return out


def conform_source(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split landing rows into (valid typed rows, rejected rows with their reason)."""
    checked = conform_columns(df, schema)
    valid = checked.where(F.col(REASON).isNull()).drop(REASON)
    rejected = checked.where(F.col(REASON).isNotNull())
    return valid, rejected
