"""Sinks: stored tables and views, bulk loads, CSV exports and partitioned writes.

Tables go to the session catalog (``saveAsTable``) so that the cluster's
warehouse location applies.  Files go to paths given by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from shopworks.functions.calendar import metric_time
from shopworks.session import materialize, new_run_dir

# Spark writer modes for the three bulk-load modes.
LOAD_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}

# CSV options that keep text exactly (blanks, quotes, new lines) and times to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_table(df: DataFrame, name: str, writer: DataFrameWriter | None = None) -> DataFrame:
    """Store rows as a table in a fresh folder below the shared one and point the table at it.

    The folder of an earlier build is neither reused nor removed: a new session whose catalog does not
    know the table can rebuild it, and results still held from the earlier build can be read.
    """
    spark = df.sparkSession
    (writer or df.write).mode("overwrite").option("path", new_run_dir(spark, name)).saveAsTable(name)
    return spark.table(name)


def point_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Make the Parquet files of a folder the rows of a table without copying them.

    A table that exists keeps its columns and descriptions, and its old folder stays as it is, so the new rows
    may come from the table itself.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION {_sql_text(folder)}")
    else:
        spark.catalog.createTable(name, folder, "parquet", spark.read.parquet(folder).schema)
    return spark.table(name)


def load_table(df: DataFrame, name: str, if_exists: str = "replace") -> bool:
    """Bulk-load rows into a table in ``fail``, ``replace`` or ``append`` mode.

    ``fail`` raises when the table exists; ``replace`` swaps the whole table;
    ``append`` adds rows.  Empty input is skipped and writes nothing.
    Returns whether anything was written.
    """
    if if_exists not in LOAD_MODES:
        raise ValueError(f"if_exists must be one of {sorted(LOAD_MODES)}")
    if df.isEmpty():
        return False
    exists = df.sparkSession.catalog.tableExists(name)
    if if_exists == "replace" or not exists:
        replace_table(df, name)
    else:
        df.write.mode(LOAD_MODES[if_exists]).saveAsTable(name)
    return True


def materialize_table(
    df: DataFrame,
    name: str,
    description: str | None = None,
    column_descriptions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild a model as a stored table (replacing it) with table and column descriptions."""
    spark = df.sparkSession
    replace_table(df, name)
    if description:
        spark.sql(f"COMMENT ON TABLE {_quote(name)} IS {_sql_text(description)}")
    for column, text in (column_descriptions or {}).items():
        spark.sql(f"ALTER TABLE {_quote(name)} ALTER COLUMN {_quote(column)} COMMENT {_sql_text(text)}")
    return spark.table(name)


def materialize_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Publish a model as a view that stores no rows.

    The view keeps the query text, so every read plans it again and sees the
    current contents of its sources.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_quote(name)} AS {select_sql}")
    return spark.table(name)


def export_query(
    df: DataFrame,
    name: str,
    export_as: str = "table",
    alias: str | None = None,
    cache: bool = False,
) -> DataFrame:
    """Publish a saved query as a table or a view, optionally under an alias and cached.

    Returns the published relation as read back from the catalog.
    """
    spark = df.sparkSession
    if export_as == "table":
        published = replace_table(df, name)
    elif export_as == "view":
        df.createOrReplaceTempView(name)
        published = spark.table(name)
    else:
        raise ValueError("export_as must be 'table' or 'view'")
    target = name
    if alias:
        published.createOrReplaceTempView(alias)
        target = alias
    if cache:
        spark.catalog.cacheTable(target)
    return spark.table(target)


def export_csv(tables: Mapping[str, DataFrame], directory: str, prefix: str) -> dict[str, str]:
    """Write each non-empty table as a CSV folder ``prefix_name`` with a header line.

    Returns {folder name: path} for every folder written; empty tables are
    skipped.
    """
    written = {}
    for entity, df in tables.items():
        if df.isEmpty():
            continue
        folder = f"{prefix}_{entity}"
        path = f"{directory.rstrip('/')}/{folder}"
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        written[folder] = path
    return written


# In the files, NULL is an empty field and empty text is a quoted empty field ("").
# Spark's reader turns both into NULL, so quoted empties are read as this
# marker first and then turned back into empty text.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a folder written by ``export_csv`` with the source's schema.

    NULL stays NULL and empty text stays empty text.
    """
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() == "string"
            else F.col(f.name)
            for f in schema.fields
        ]
    )


#: Rows per file that partitioned writes aim at when they choose folders by size.
ROWS_PER_FILE = 1_000_000


def plan_periods(df: DataFrame, date_col: str, grain: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The ``folder`` and number of ``rows`` of each ``period`` of a grain, both named by their first day.

    Neighbouring periods share a folder, named by the first of them, until it holds ``rows_per_file`` rows; a
    larger period has a folder to itself.  Rows without a date have a folder of their own (NULL).
    """
    sizes = df.groupBy(metric_time(F.col(date_col), grain).alias("period")).agg(F.count(F.lit(1)).alias("rows"))
    earlier = F.sum("rows").over(Window.orderBy("period")) - F.col("rows")  # over the calendar's periods only
    pooled = sizes.withColumn("pool", F.floor(earlier / rows_per_file))
    first = F.min("period").over(Window.partitionBy("pool"))
    return pooled.select("period", "rows", F.when(F.col("period").isNotNull(), first).alias("folder"))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    cluster_by: Sequence[str],
    num_partitions: int | None = None,
    mode: str = "errorifexists",
    grain: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write rows partitioned by a column and sorted by key within each file.

    Without ``grain`` each value of the column has a folder.  With one (``day``, ``week`` or ``month``; the
    column is a date or a time) folders hold whole periods and follow the size of the data (see
    ``plan_periods``): they are named ``<column>_from`` and the column itself stays in the files.

    Rows are range-partitioned on (folder, key) into ``num_partitions`` writers, so a folder with many rows is
    split over several writers and files.  By default there are as many writers as the session has shuffle
    partitions, or with ``grain`` one for every ``rows_per_file`` rows.
    """
    n, folder = num_partitions, partition_col
    if grain:
        folder = f"{partition_col}_from"
        plan = materialize(plan_periods(df, partition_col, grain, rows_per_file), "periods")
        n = n or -(-(plan.agg(F.sum("rows")).first()[0] or 1) // rows_per_file)
        # One row per period of the calendar, so its size does not follow the data.
        places = F.broadcast(plan.select(F.col("period").alias("_period"), F.col("folder").alias(folder)))
        df = df.join(places, metric_time(F.col(partition_col), grain) == F.col("_period"), "left").drop("_period")
    n = n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [folder, *cluster_by]
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode(mode).partitionBy(folder).parquet(path)


def partition_report(spark: SparkSession, path: str, partition_col: str, schema) -> DataFrame:
    """Rows per partition value of a partitioned folder (NULL for the default partition)."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .groupBy(partition_col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
