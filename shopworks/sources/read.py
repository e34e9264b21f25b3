"""Typed reads of the landing sources from a configurable location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.sources.schemas import FEED_SCHEMA, PROFILE_SCHEMA, SOURCE_SCHEMAS

# Where a source lives below its root folder; ``{name}`` is the source name.
DEFAULT_LAYOUT = "raw_{name}.{ext}"
EXTENSIONS = {"parquet": "parquet", "csv": "csv", "json": "json", "orc": "orc"}


def source_path(root: str, name: str, format: str = "parquet", layout: str = DEFAULT_LAYOUT) -> str:
    return f"{root.rstrip('/')}/" + layout.format(name=name, ext=EXTENSIONS.get(format, format))


def read_source(
    spark: SparkSession,
    root: str,
    name: str,
    format: str = "parquet",
    layout: str = DEFAULT_LAYOUT,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan one landing source with its declared schema (never an inferred one)."""
    schema = SOURCE_SCHEMAS[name]
    path = source_path(root, name, format, layout)
    if format == "csv" and not options:
        from shopworks.sources.sinks import read_csv_export

        return read_csv_export(spark, path, schema)
    reader = spark.read.schema(schema).format(format)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one Parquet table ``<root>/<table>.parquet`` as stored."""
    schemas = {"order_feed": FEED_SCHEMA, "customer_profiles": PROFILE_SCHEMA}
    reader = spark.read
    if table in schemas:
        reader = reader.schema(schemas[table])
    return reader.parquet(f"{root.rstrip('/')}/{table}.parquet")


class Sources:
    """Lazy typed handles on the landing sources under one root folder."""

    def __init__(self, spark: SparkSession, root: str, format: str = "parquet", layout: str = DEFAULT_LAYOUT):
        self.spark, self.root, self.format, self.layout = spark, root, format, layout

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_source(self.spark, self.root, name, self.format, self.layout)
        raise AttributeError(name)

    def stored(self, name: str) -> DataFrame:
        """A source with the types its files have, for checking them against the declared ones."""
        return self.spark.read.format(self.format).load(source_path(self.root, name, self.format, self.layout))

    def feed(self) -> DataFrame:
        return read_table(self.spark, self.root, "order_feed")

    def profiles(self) -> DataFrame:
        return read_table(self.spark, self.root, "customer_profiles")
