"""The order feed: JSON order messages, validated and typed.

A delivery is valid when its payload is exactly one JSON object, ``id`` and
``store_id`` are present and non-empty, ``ordered_at`` is an ISO-8601 date-time
('T' or space separator, optionally 'Z' or '+00:00'; no offset means UTC) and
every present amount is an integer or the text of an integer.  Missing
customers or amounts are NULL.  Invalid deliveries are kept aside with the
reasons, never dropped silently.

Parsing is one ``from_json`` projection: every field is read as text (a JSON
number keeps its literal text) and then checked and cast, so the work stays in
Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopworks.sources.schemas import SOURCE_SCHEMAS

ORDER_FIELDS = [f.name for f in SOURCE_SCHEMAS["orders"].fields]
AMOUNTS = ["subtotal", "tax_paid", "order_total"]
CORRUPT = "_corrupt_record"

# Accepted ordered_at text: date, 'T' or space, time with optional fraction, optional UTC offset.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?$"
INTEGER_PATTERN = r"^-?\d+$"

_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ORDER_FIELDS] + [T.StructField(CORRUPT, T.StringType())]
)


def parse_order_feed(feed: DataFrame) -> DataFrame:
    """Typed order columns plus ``reject_reason`` (NULL for a valid delivery), one row per delivery."""
    # The parsed message is produced by a generator, so later filters on its
    # fields stay above it and every payload is parsed exactly once (a filter
    # pushed below a projection would repeat the parse for each field it uses).
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
    message = F.from_json("payload", _TEXT_SCHEMA, options)
    parsed = feed.select("feed_seq", "payload", F.inline(F.array(F.struct(message.alias("m")))))

    def m(name: str):
        return F.col(f"m.{name}")

    # The parser stops at the end of the first object.  As first of two array elements, a payload that
    # goes on after its object gives a broken array or another length.
    alone = F.json_array_length(F.concat(F.lit("["), "payload", F.lit(",0]"))) == 2
    broken = F.col("m").isNull() | m(CORRUPT).isNotNull() | ~F.coalesce(alone, F.lit(False))
    ts_text = F.trim(m("ordered_at"))
    ts_ok = ts_text.rlike(TIMESTAMP_PATTERN)
    ordered_at = F.when(ts_ok, F.regexp_replace(ts_text, r"(Z|\+00:00)$", "").try_cast("timestamp"))
    amounts = {a: F.when(F.trim(m(a)).rlike(INTEGER_PATTERN), F.trim(m(a)).try_cast("bigint")) for a in AMOUNTS}
    reasons = [
        F.when(broken, F.lit("payload: not a JSON object")),
        F.when(~broken & (m("id").isNull() | (m("id") == "")), F.lit("id: required")),
        F.when(~broken & (m("store_id").isNull() | (m("store_id") == "")), F.lit("store_id: required")),
        F.when(~broken & (m("ordered_at").isNull() | ordered_at.isNull()), F.lit("ordered_at: not an ISO-8601 time")),
    ] + [F.when(~broken & m(a).isNotNull() & amounts[a].isNull(), F.lit(f"{a}: not an integer")) for a in AMOUNTS]
    reason = F.array_join(F.array_compact(F.array(*reasons)), "; ")
    return parsed.select(
        "feed_seq",
        m("id").alias("id"),
        m("customer").alias("customer"),
        ordered_at.alias("ordered_at"),
        m("store_id").alias("store_id"),
        *[amounts[a].alias(a) for a in AMOUNTS],
        F.nullif(reason, F.lit("")).alias("reject_reason"),
        "payload",
    )


def split_order_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid orders with feed_seq, rejected deliveries with payload and reason)."""
    parsed = parse_order_feed(feed)
    valid = parsed.where(F.col("reject_reason").isNull()).select("feed_seq", *ORDER_FIELDS)
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select("feed_seq", "payload", "reject_reason")
    return valid, rejected


def append_json_records(
    spark, path: str, schema: T.StructType, target_path: str, quarantine_path: str
) -> DataFrame:
    """Append JSON-lines records to a landing folder with the declared schema.

    Values are read as text and cast to the declared types, so a record with
    an unreadable value is quarantined with its reasons instead of failing the
    load or being dropped.  Returns the appended rows.
    """
    from shopworks.sources.conform import REASON, conform_columns

    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text).json(path)
    checked = conform_columns(raw, schema)
    valid = checked.where(F.col(REASON).isNull()).drop(REASON)
    checked.where(F.col(REASON).isNotNull()).write.mode("append").parquet(quarantine_path)
    valid.write.mode("append").parquet(target_path)
    return valid
