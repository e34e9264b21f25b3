"""Jobs for reading, landing, storing and exporting tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.jobs._common import location_key, sources
from shopworks.operators.incremental import high_water_marks as _marks
from shopworks.operators.incremental import incremental_filter as _newer
from shopworks.operators.incremental import merge_upsert as _upsert
from shopworks.operators.ranking import first_per_key
from shopworks.plans import staging
from shopworks.session import materialize, new_run_dir, run_concurrently
from shopworks.sources import feed as feed_io
from shopworks.sources.landing import append_landed, land_source
from shopworks.sources.periods import PeriodTable
from shopworks.sources.read import source_path
from shopworks.sources.schemas import PROFILE_SCHEMA, SOURCE_SCHEMAS
from shopworks.sources.sinks import (
    export_csv,
    load_table,
    materialize_table as _table,
    materialize_view as _view,
    partition_report,
    read_csv_export,
    write_partitioned as _write_partitioned,
)

# Database of stored staging tables.
STAGING_DATABASE = "staging"
# Folder prefix of the CSV export.
EXPORT_PREFIX = "shop"
# Descriptions stored with the location table.
LOCATION_DOCS = (
    "Shops of the chain, one row per shop as received; opening time truncated to the day.",
    {
        "location_id": "Shop id from the point-of-sale system.",
        "location_name": "Shop name as written by the shop system.",
        "tax_rate": "Sales tax rate applied to orders, as a fraction.",
        "opened_at": "Day the shop opened (midnight UTC).",
    },
)


def read_source(spark: SparkSession, root: str) -> DataFrame:
    """The orders source read with its declared schema."""
    return sources(spark, root).orders


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the location model as a described table and read it back."""
    description, columns = LOCATION_DOCS
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STAGING_DATABASE}")
    stores = sources(spark, root).stores
    return _table(staging.stg_locations(stores), f"{STAGING_DATABASE}.stg_locations", description, columns)


def materialize_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish staged orders as a view over the raw files and read through it."""
    src = sources(spark, root)
    path = source_path(src.root, "orders")
    select = f"SELECT {', '.join(staging.STG_ORDERS_SQL)} FROM parquet.`{path}`"
    return _view(spark, "stg_orders", select)


def write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write the customer extracts partitioned by sign-up day, sorted by customer; report rows per partition."""
    path = f"{new_run_dir(spark, 'customer_profiles')}/by_signup_day"
    _write_partitioned(sources(spark, root).profiles(), path, "customer_signup_at", ["customer_id"])
    return partition_report(spark, path, "customer_signup_at", PROFILE_SCHEMA)


def export_query(spark: SparkSession, root: str) -> DataFrame:
    """Publish the new-customer orders saved query as table, view and alias (cached); read back the alias."""
    from shopworks.jobs.metrics import new_customer_orders_result, publish_new_customer_orders

    return publish_new_customer_orders(new_customer_orders_result(spark, root), cache=True)


def export_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write every non-empty raw source as CSV folder ``shop_<entity>``; report rows written."""
    src = sources(spark, root)
    out = new_run_dir(spark, "csv_export")
    written = export_csv({name: getattr(src, name) for name in SOURCE_SCHEMAS}, out, EXPORT_PREFIX)
    frames = [
        read_csv_export(spark, path, SOURCE_SCHEMAS[folder[len(EXPORT_PREFIX) + 1:]])
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(folder).alias("name"), "rows")
        for folder, path in written.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Latest order and post times, used to date the next append batch."""
    src = sources(spark, root)
    return _marks({"orders": (src.orders, "ordered_at"), "tweets": (src.tweets, "tweeted_at")})


def _valid_feed(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = feed_io.split_order_feed(sources(spark, root).feed())
    return valid


def incremental_filter(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed deliveries newer than the latest order already landed."""
    src = sources(spark, root)
    return _newer(_valid_feed(spark, root), src.orders, "ordered_at")


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Landed orders upserted by id with the valid feed deliveries."""
    src = sources(spark, root)
    batch = _valid_feed(spark, root).drop("feed_seq")
    return _upsert(src.orders, batch, "id")


# Database of the landed typed tables.
LANDING_DATABASE = "landing"


def append_order_feed(spark: SparkSession, root: str, database: str = LANDING_DATABASE) -> DataFrame:
    """Parse the feed, append its valid orders to the landed orders table and quarantine the other deliveries.

    The table is the one that ``land_sources`` stores; where there is none yet, the raw orders are landed first.
    """
    src = sources(spark, root)
    if not spark.catalog.tableExists(f"{database}.orders"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        land_source(src.stored("orders"), "orders", database, int(spark.conf.get("spark.sql.shuffle.partitions")))
    valid, rejected = feed_io.split_order_feed(src.feed())
    append_landed(valid.select(*feed_io.ORDER_FIELDS), "orders", database)
    load_table(rejected, f"{database}.orders_rejected_deliveries", "append")
    return valid


def merge_orders_by_month(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Merge the order feed into the orders stored by month (or day) and report what changed in each month.

    The stored table begins with all raw orders.  Only the periods that a new order enters or leaves are
    written again; invalid deliveries are quarantined.
    """
    src = sources(spark, root)
    database = f"orders_{location_key(root)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = PeriodTable(spark, f"{database}.orders_by_{grain}", "id", "ordered_at", grain)
    table.replace(src.orders)
    valid, rejected = feed_io.split_order_feed(src.feed())
    load_table(rejected, f"{database}.rejected_deliveries", "replace")
    new = materialize(first_per_key(valid, ["id"], [("feed_seq", "desc")]).drop("feed_seq"), "new-orders")
    month = F.trunc("ordered_at", "month").alias("ordered_month")

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(month).agg(F.count(F.lit(1)).alias("n")).select("ordered_month", F.lit(name).alias("name"), "n")

    replaced = src.orders.join(new.select("id"), "id", "left_semi")
    counts = [rows(src.orders, "rows_before"), rows(replaced, "rows_replaced"), rows(new, "rows_added")]
    table.merge(new)
    counts = reduce(DataFrame.union, [*counts, rows(table.read(), "rows_after")])
    names = ["rows_before", "rows_replaced", "rows_added", "rows_after"]
    return counts.groupBy("ordered_month").agg(*[F.coalesce(F.sum(F.when(F.col("name") == x, F.col("n"))), F.lit(0)).alias(x) for x in names])


def land_sources(spark: SparkSession, root: str, database: str = LANDING_DATABASE,
                 buckets: int | None = None) -> DataFrame:
    """Land the seven raw sources: enforce schemas, store typed and quarantine tables, report counts.

    Orders and items are stored bucketed by order id, so the marts built from
    the landed tables join them without a shuffle.  The number of ``buckets``
    defaults to the session's shuffle partitions, which a cluster sizes for
    its data.
    """
    src = sources(spark, root)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def land(name: str) -> DataFrame:
        typed, rejected = land_source(src.stored(name), name, database, buckets)
        return spark.table(typed).select(F.lit(name).alias("source"), F.lit(True).alias("ok")).unionByName(
            spark.table(rejected).select(F.lit(name).alias("source"), F.lit(False).alias("ok"))
        )

    # The seven sources land independently; submit them together.
    frames = run_concurrently({name: (lambda n=name: land(n)) for name in SOURCE_SCHEMAS})
    # One row without an outcome per source, so that an empty source is reported too.
    named = spark.createDataFrame([(name, None) for name in SOURCE_SCHEMAS], "source string, ok boolean")
    return reduce(DataFrame.unionByName, frames.values(), named).groupBy("source").agg(
        F.count("ok").alias("rows_read"),
        F.count_if(F.col("ok")).alias("rows_loaded"),
        F.count_if(~F.col("ok")).alias("rows_rejected"),
    )
