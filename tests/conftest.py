import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shopworks-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def rows(df_or_rows):
    """Rows as tuples sorted with NULLs last, for order-free comparison."""
    data = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return sorted((tuple(r) for r in data), key=lambda r: tuple((x is None, "" if x is None else x) for x in r))
