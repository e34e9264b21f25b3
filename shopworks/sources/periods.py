"""Stored tables partitioned by period (day or month), merged by replacing only the periods concerned.

The table lives in the catalog, which knows the folder of each period.  A merge writes the new state of the
periods that it touches to a fresh folder and then points the catalog there, one period at a time; the files
of all other periods stay as they are, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopworks.session import new_run_dir
from shopworks.sources.sinks import _quote, replace_table

PERIOD = "period"
FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM"}
#: Period of rows without a time.
UNDATED = "undated"


def period_of(time: Column, grain: str) -> Column:
    """Text of the UTC day or month of a time, or ``UNDATED``."""
    return F.coalesce(F.date_format(time, FORMATS[grain]), F.lit(UNDATED))


class PeriodTable:
    """A catalog table of rows with a key and a time, partitioned by the time's day or month."""

    def __init__(self, spark: SparkSession, name: str, key: str, time_col: str, grain: str = "month"):
        if grain not in FORMATS:
            raise ValueError(f"grain must be one of {sorted(FORMATS)}")
        self.spark, self.name, self.key, self.time_col, self.grain = spark, name, key, time_col, grain

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PERIOD, period_of(F.col(self.time_col), self.grain))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Rows in order of period and key, so a large period is written by several tasks and a small one by one."""
        return rows.repartitionByRange(PERIOD, self.key).sortWithinPartitions(PERIOD, self.key)

    def read(self) -> DataFrame:
        """The stored rows with their ``period``; a filter on it skips the other periods' folders."""
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table."""
        dealt = self._dealt(self._placed(rows))
        replace_table(dealt, self.name, dealt.write.partitionBy(PERIOD))

    def merge(self, batch: DataFrame) -> list[str]:
        """Replace the stored rows whose key is in ``batch``, in whatever period, and add the others.

        Returns the periods that were written.  Rows without a key never match and are added.  Repeating a
        merge, also one that stopped midway, leads to the same rows.
        """
        table, batch = self.read(), self._placed(batch).select(*self.read().columns)
        keys = batch.select(self.key).dropna().distinct()
        concerned = table.join(keys, self.key, "left_semi").select(PERIOD).union(batch.select(PERIOD)).distinct()
        periods = sorted(x[PERIOD] for x in concerned.collect())  # as many as the calendar has at most
        if not periods:
            return []
        kept = table.where(F.col(PERIOD).isin(periods)).join(keys, self.key, "left_anti").select(*table.columns)
        folder = new_run_dir(self.spark, self.name)
        self._dealt(kept.unionByName(batch)).write.partitionBy(PERIOD).parquet(folder)

        fields = T.StructType([f for f in table.schema.fields if f.name == PERIOD])  # as text, not as dates
        filled = {x[PERIOD] for x in self.spark.read.schema(fields).parquet(folder).distinct().collect()}
        known = {x["partition"] for x in self.spark.sql(f"SHOW PARTITIONS {_quote(self.name)}").collect()}
        for period in periods:
            spec, place = f"PARTITION ({PERIOD} = '{period}')", f"'{folder}/{PERIOD}={period}'"
            if period not in filled:  # all its rows went to other periods
                change = f"DROP {spec}"
            elif f"{PERIOD}={period}" in known:
                change = f"{spec} SET LOCATION {place}"
            else:
                change = f"ADD {spec} LOCATION {place}"
            self.spark.sql(f"ALTER TABLE {_quote(self.name)} {change}")
        return periods
