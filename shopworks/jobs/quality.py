"""Data-test jobs over the staged models, and the full quality and freshness reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.jobs._common import sources
from shopworks.operators import quality as Q
from shopworks.plans import landing
from shopworks.plans.models import RetailModels
from shopworks.session import materialize, run_concurrently
from shopworks.plans.quality_suite import quality_report as _report
from shopworks.plans.quality_suite import tested_orders
from shopworks.plans.marts import orders_with_items
from shopworks.sources.sinks import replace_table

ACCEPTED_PRODUCT_TYPES = ["jaffle", "beverage"]
FRESHNESS_AS_OF = "2025-02-01 00:00:00"
DIFF_COLUMNS = ["id", "subtotal", "tax_paid", "order_total"]


def _m(spark: SparkSession, root: str) -> RetailModels:
    return RetailModels(sources(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged product rows without a product id."""
    return Q.check_not_null(_m(spark, root).stg_products, "product_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Staged order ids that occur in more than one row, with their counts."""
    return Q.check_unique(_m(spark, root).stg_orders, "order_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged product types other than jaffle and beverage, with their counts."""
    return Q.check_accepted_values(_m(spark, root).stg_products, "product_type", ACCEPTED_PRODUCT_TYPES)


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Staged items whose order id matches no staged order."""
    m = _m(spark, root)
    return Q.check_relationship(m.stg_order_items, "order_id", m.stg_orders, "order_id")


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders whose total minus tax is not their subtotal."""
    orders = _m(spark, root).stg_orders
    return Q.check_expression(orders, F.col("order_total") - F.col("tax_paid") == F.col("subtotal"))


def table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Landed order amounts against the amounts priced from their items."""
    src = sources(spark, root)
    expected = landing.price_orders(src.orders, src.items, src.products, src.stores)
    return Q.table_diff(src.orders, expected, DIFF_COLUMNS)


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Age of the newest order and shop opening at the start of February 2025, with a status."""
    src = sources(spark, root)
    return Q.source_freshness(
        {"orders": (src.orders, "ordered_at"), "stores": (src.stores, "opened_at")}, FRESHNESS_AS_OF
    )


def model_frames(m: RetailModels) -> dict[str, DataFrame]:
    """The models the declared tests read."""
    from shopworks.plans.customer_loads import int_customers

    return {
        "stg_customers": m.stg_customers,
        "stg_locations": m.stg_locations,
        "stg_orders": m.stg_orders,
        "stg_order_items": m.stg_order_items,
        "stg_products": m.stg_products,
        "stg_supplies": m.stg_supplies,
        "int_customers": int_customers(m.stg_customers, full_refresh=True),
        "order_items": m.order_items,
        "orders": m.orders,
        "customers": m.customers(),
    }


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failures of all 28 declared tests, one row per test.

    The item and order marts feed several tests each, so they are written
    once to the shared folder instead of being rebuilt per test; the order
    mart is built from the stored items, without the order numbers, which no test reads.
    """
    m = _m(spark, root)
    models = model_frames(m)
    models["order_items"] = materialize(m.order_items, "order_items")
    models["orders"] = materialize(orders_with_items(m.stg_orders, models["order_items"]), "orders")
    return _report(models)


PUBLISHED_ORDER_COLUMNS = [
    "order_id", "customer_id", "ordered_at", "subtotal", "tax_paid", "order_total", "order_items_subtotal",
]


def publish_tested_orders(spark: SparkSession, root: str, database: str = "published") -> DataFrame:
    """Test every row of the order mart; publish those that pass as ``orders`` and quarantine the others.

    Returns both tables together: the published rows have no ``failed_tests``.
    """
    m = _m(spark, root)
    orders = materialize(orders_with_items(m.stg_orders, m.order_items).select(*PUBLISHED_ORDER_COLUMNS), "orders")
    tested = materialize(tested_orders(orders, m.stg_customers), "tested-orders")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = run_concurrently({
        "orders": lambda: replace_table(tested.where("failed_tests IS NULL").drop("failed_tests"), f"{database}.orders"),
        "rejected": lambda: replace_table(tested.where("failed_tests IS NOT NULL"), f"{database}.orders_rejected"),
    })
    return tables["orders"].withColumn("failed_tests", F.lit(None).cast("string")).unionByName(tables["rejected"])
