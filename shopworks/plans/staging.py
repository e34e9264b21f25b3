"""Staging models: rename, type and lightly derive each landing source.

Staging never filters or deduplicates: one output row per input row.  The
models are plain projections, so Spark fuses them into the scan and prunes
every column a later step does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.functions import cents_to_dollars, surrogate_key, synthetic_customer_attributes
from shopworks.sources.conform import normalize_product_type

FOOD_TYPE = "jaffle"
DRINK_TYPE = "beverage"


def stg_customers(customers: DataFrame) -> DataFrame:
    """customer_id, customer_name, and an email, country and sign-up date derived from the id."""
    attrs = synthetic_customer_attributes("id")
    return customers.select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        attrs["customer_email"].alias("customer_email"),
        attrs["customer_country_code"].alias("customer_country_code"),
        attrs["customer_signup_at"].alias("customer_signup_at"),
    )


def stg_locations(stores: DataFrame) -> DataFrame:
    """Shops as locations; the opening time is truncated to midnight UTC."""
    return stores.select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        F.col("tax_rate"),
        F.date_trunc("day", F.col("opened_at")).alias("opened_at"),
    )


# The staged orders projection as SQL, so that the same definition serves
# the DataFrame model and a stored view over the raw files.
STG_ORDERS_SQL = [
    "id AS order_id",
    "store_id AS location_id",
    "customer AS customer_id",
    "subtotal AS subtotal_cents",
    "tax_paid AS tax_paid_cents",
    "order_total AS order_total_cents",
    "CAST(CAST(subtotal AS DECIMAL(19,0)) / 100 AS DECIMAL(19,2)) AS subtotal",
    "CAST(CAST(tax_paid AS DECIMAL(19,0)) / 100 AS DECIMAL(19,2)) AS tax_paid",
    "CAST(CAST(order_total AS DECIMAL(19,0)) / 100 AS DECIMAL(19,2)) AS order_total",
    "date_trunc('DAY', ordered_at) AS ordered_at",
]


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with renamed keys, cent and dollar amounts, and the order day as a timestamp."""
    return orders.selectExpr(*STG_ORDERS_SQL)


def stg_order_items(items: DataFrame) -> DataFrame:
    """One row per unit sold, keyed by its own id and linked to its declared order."""
    return items.select(
        F.col("id").alias("order_item_id"),
        F.col("order_id"),
        F.col("sku").alias("product_id"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Products with a normalized type, price in dollars and 0/1 food and drink flags."""
    ptype = normalize_product_type("type")
    return products.select(
        F.col("sku").alias("product_id"),
        F.col("name").alias("product_name"),
        ptype.alias("product_type"),
        F.col("description").alias("product_description"),
        cents_to_dollars("price").alias("product_price"),
        F.when(ptype == FOOD_TYPE, 1).otherwise(0).cast("int").alias("is_food_item"),
        F.when(ptype == DRINK_TYPE, 1).otherwise(0).cast("int").alias("is_drink_item"),
    )


def stg_supplies(supplies: DataFrame) -> DataFrame:
    """Supplies per SKU with a hashed (supply, SKU) key and cost in dollars."""
    return supplies.select(
        surrogate_key("id", "sku").alias("supply_uuid"),
        F.col("id").alias("supply_id"),
        F.col("sku").alias("product_id"),
        F.col("name").alias("supply_name"),
        cents_to_dollars("cost").alias("supply_cost"),
        F.col("perishable").alias("is_perishable_supply"),
    )


def stg_tweets(tweets: DataFrame) -> DataFrame:
    """Customer posts with renamed columns; text is kept exactly as posted."""
    return tweets.select(
        F.col("id").alias("tweet_id"),
        F.col("user_id").alias("customer_id"),
        F.col("tweeted_at"),
        F.col("content"),
    )
