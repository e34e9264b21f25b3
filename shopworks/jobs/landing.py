"""Jobs applying the point-of-sale landing rules to the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.jobs._common import sources
from shopworks.plans import baskets, landing


def price_orders(spark: SparkSession, root: str) -> DataFrame:
    """Subtotal, tax and total of each order id, priced from its items, product prices and shop tax rate."""
    src = sources(spark, root)
    return landing.price_orders(src.orders, src.items, src.products, src.stores)


def purchasing_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer rows that placed at least one order."""
    src = sources(spark, root)
    return landing.purchasing_customers(src.customers, src.orders)


def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each order with weekday (Monday 0), weekend flag, minute of day and season."""
    return landing.calendar_attributes(sources(spark, root).orders)


def trading_status(spark: SparkSession, root: str) -> DataFrame:
    """Each order with days since its shop opened, whether it had opened, and whether it was within hours."""
    src = sources(spark, root)
    return landing.trading_status(src.orders, src.stores)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Orders that contain both of two products, for menu and combo planning."""
    return baskets.products_bought_together(sources(spark, root).items)


def post_product_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Posts that name each product, and those of them by customers who had bought it."""
    src = sources(spark, root)
    return baskets.post_product_mentions(src.tweets, src.products, src.orders, src.items)
