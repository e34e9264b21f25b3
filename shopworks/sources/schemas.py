"""Declared schemas of the seven landing sources.

Spark's Parquet reader ignores NOT NULL, so the required fields are also
listed separately and enforced by ``conform_source``.  Money is integer cents,
times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(("id", S, False), ("name", S, True)),
    "items": _schema(("id", S, False), ("order_id", S, False), ("sku", S, True)),
    "orders": _schema(
        ("id", S, False),
        ("customer", S, True),
        ("ordered_at", TS, True),
        ("store_id", S, False),
        ("subtotal", L, True),
        ("tax_paid", L, True),
        ("order_total", L, True),
    ),
    "products": _schema(
        ("sku", S, True), ("name", S, True), ("type", S, True), ("price", L, True), ("description", S, True)
    ),
    "stores": _schema(("id", S, False), ("name", S, True), ("opened_at", TS, True), ("tax_rate", D, True)),
    "supplies": _schema(
        ("id", S, False), ("name", S, True), ("cost", L, True), ("perishable", B, True), ("sku", S, True)
    ),
    "tweets": _schema(("id", S, False), ("user_id", S, False), ("tweeted_at", TS, True), ("content", S, True)),
}

# Other inputs: the order feed (JSON messages), weekly loyalty extracts and saved countries.
FEED_SCHEMA = _schema(("feed_seq", L, False), ("received_at", TS, False), ("payload", S, False))

PROFILE_SCHEMA = _schema(
    ("customer_id", S, False),
    ("customer_name", S, True),
    ("customer_email", S, True),
    ("customer_country_code", S, True),
    ("customer_signup_at", T.DateType(), True),
    ("extracted_at", TS, False),
)

# Log of saved customer countries, in the order in which they were recorded.
CHANGE_SCHEMA = _schema(
    ("change_seq", L, False), ("customer_id", S, False), ("customer_country_code", S, True), ("changed_at", TS, False)
)


def required_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]
