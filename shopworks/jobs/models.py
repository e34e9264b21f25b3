"""Jobs that return one staging model or mart, read from the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.jobs._common import sources
from shopworks.plans import marts
from shopworks.plans.models import RetailModels
from shopworks.sources.sinks import replace_table

# Orders before this time make up the customer mart "as of" the start of 2024.
CUSTOMER_CUTOFF = "2024-01-01 00:00:00"


def _models(spark: SparkSession, root: str) -> RetailModels:
    return RetailModels(sources(spark, root))


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers with derived email, country and sign-up date."""
    return _models(spark, root).stg_customers


def stg_locations(spark: SparkSession, root: str) -> DataFrame:
    """Staged shops as locations, opening time truncated to the day."""
    return _models(spark, root).stg_locations


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders with cent and dollar amounts and the order day."""
    return _models(spark, root).stg_orders


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Staged units sold with their own order id."""
    return _models(spark, root).stg_order_items


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Staged products with normalized type, price in dollars and food and drink flags."""
    return _models(spark, root).stg_products


def stg_supplies(spark: SparkSession, root: str) -> DataFrame:
    """Staged supplies with a hashed key of supply and SKU and cost in dollars."""
    return _models(spark, root).stg_supplies


def stg_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Staged customer posts, text unchanged."""
    return _models(spark, root).stg_tweets


def mart_order_items(spark: SparkSession, root: str) -> DataFrame:
    """The item mart: each unit with order day, product attributes and product supply cost."""
    return _models(spark, root).order_items


def mart_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order mart: orders with item rollups, flags and the customer's order number."""
    return _models(spark, root).orders


def mart_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer mart counting only orders placed before 2024-01-01 UTC."""
    return _models(spark, root).customers(cutoff=CUSTOMER_CUTOFF)


def order_details(spark: SparkSession, root: str) -> DataFrame:
    """Order columns the order mart leaves out: item count, food and drink subtotals, shop name, first-order flag."""
    m = _models(spark, root)
    return marts.order_details(marts.orders_with_items(m.stg_orders, m.order_items, subtotals=True), m.stg_locations)


def time_spine(spark: SparkSession, root: str) -> DataFrame:
    """Daily spine spanning the first to the last order day."""
    from shopworks.operators.metrics import time_spine as spine, time_bounds

    m = _models(spark, root)
    return spine(spark, time_bounds(m.stg_orders, "ordered_at"))


MARTS_DATABASE = "marts"


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store a dimension as a table (replacing it) and read it back."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {MARTS_DATABASE}")
    return replace_table(df, f"{MARTS_DATABASE}.{name}")


def mart_locations(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension stored as a table."""
    return _stored(spark, _models(spark, root).locations, "locations")


def mart_products(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension stored as a table."""
    return _stored(spark, _models(spark, root).products, "products")


def mart_supplies(spark: SparkSession, root: str) -> DataFrame:
    """The supply dimension stored as a table."""
    return _stored(spark, _models(spark, root).supplies, "supplies")
