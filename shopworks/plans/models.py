"""The model graph over one set of landing sources.

``RetailModels`` wires staging, marts and the customer table together.  Each
model is a lazily built DataFrame, so asking for one mart plans only the
sources it needs and Spark prunes every unused column at the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from shopworks.plans import marts, staging
from shopworks.sources.read import Sources


class RetailModels:
    def __init__(self, sources: Sources):
        self.sources = sources

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.sources.customers)

    @cached_property
    def stg_locations(self) -> DataFrame:
        return staging.stg_locations(self.sources.stores)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.sources.orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.sources.items)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.sources.products)

    @cached_property
    def stg_supplies(self) -> DataFrame:
        return staging.stg_supplies(self.sources.supplies)

    @cached_property
    def stg_tweets(self) -> DataFrame:
        return staging.stg_tweets(self.sources.tweets)

    # marts
    @cached_property
    def order_items(self) -> DataFrame:
        return marts.mart_order_items(self.stg_order_items, self.stg_orders, self.stg_products, self.stg_supplies)

    @cached_property
    def order_items_with_location(self) -> DataFrame:
        return marts.order_items_with_location(
            self.stg_order_items, self.stg_orders, self.stg_products, self.stg_supplies
        )

    @cached_property
    def orders_with_items(self) -> DataFrame:
        """The order mart without the customer order number (enough for order metrics)."""
        return marts.orders_with_items(self.stg_orders, self.order_items)

    @cached_property
    def orders(self) -> DataFrame:
        return marts.mart_orders(self.stg_orders, self.order_items)

    @cached_property
    def customer_ids(self) -> DataFrame:
        """One row per raw customer id with its raw name."""
        return marts.distinct_customers(self.stg_customers.select("customer_id", "customer_name"))

    def customers(self, cutoff=None) -> DataFrame:
        """Customer mart (contract columns) over all orders, or orders before ``cutoff``."""
        return marts.mart_customers(self.customer_ids, self.stg_orders, cutoff).select(*marts.CUSTOMER_MART_COLUMNS)

    @cached_property
    def locations(self) -> DataFrame:
        return marts.mart_locations(self.stg_locations)

    @cached_property
    def products(self) -> DataFrame:
        return marts.mart_products(self.stg_products)

    @cached_property
    def supplies(self) -> DataFrame:
        return marts.mart_supplies(self.stg_supplies)
