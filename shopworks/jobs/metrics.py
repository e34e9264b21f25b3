"""Metric jobs: each returns one business metric, by day unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.jobs._common import sources
from shopworks.operators.metrics import DAY, group_spine, time_bounds, time_spine
from shopworks.plans import retail_metrics as B
from shopworks.plans import returning_customers
from shopworks.plans.models import RetailModels
from shopworks.session import materialize

# The shop that ``filtered_daily_metrics`` reports on.
FILTER_LOCATION = "Harbor Row"
# The day from which ``predict_returning_customers`` looks ahead.
PREDICTION_START = "2025-01-04 00:00:00"


def _m(spark: SparkSession, root: str) -> RetailModels:
    return RetailModels(sources(spark, root))


def _spine(spark: SparkSession, m: RetailModels) -> DataFrame:
    """Daily spine from the first to the last order day."""
    return time_spine(spark, time_bounds(m.stg_orders, "ordered_at"))


def metric_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue: item prices summed, tax excluded, 0 when no price is known."""
    return B.revenue(_m(spark, root).order_items)


def metric_order_cost(spark: SparkSession, root: str) -> DataFrame:
    """Daily supply cost of ordered items, summed over orders."""
    return B.order_cost(_m(spark, root).orders_with_items)


def metric_median_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median item price (an observed price)."""
    return B.median_revenue(_m(spark, root).order_items)


def metric_food_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue from food items."""
    return B.food_revenue(_m(spark, root).order_items)


def metric_drink_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue from drink items."""
    return B.drink_revenue(_m(spark, root).order_items)


def metric_average_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean item price, as a double."""
    return B.average_revenue(_m(spark, root).order_items)


def metric_food_revenue_pct(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of revenue from food, a fraction between 0 and 1."""
    return B.food_revenue_pct(_m(spark, root).order_items)


def metric_revenue_growth_mom(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue growth in percent, on every month of the spine."""
    m = _m(spark, root)
    return B.revenue_growth_mom(m.order_items, _spine(spark, m))


def metric_order_gross_profit(spark: SparkSession, root: str) -> DataFrame:
    """Daily item revenue minus order supply cost, aligned across the two facts."""
    m = _m(spark, root)
    return B.order_gross_profit(m.order_items, m.orders_with_items)


def metric_cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """All-time running revenue on every day of the spine."""
    m = _m(spark, root)
    return B.cumulative_revenue(m.order_items, _spine(spark, m))


def cumulative_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue of each month's first spine day."""
    m = _m(spark, root)
    return B.cumulative_revenue_by_month(m.order_items, _spine(spark, m))


def metric_order_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily sum of order totals, tax included."""
    return B.order_total(_m(spark, root).stg_orders)


def metric_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily number of order rows."""
    return B.orders_count(_m(spark, root).stg_orders)


def metric_large_order(spark: SparkSession, root: str) -> DataFrame:
    """Daily number of orders of 20 dollars or more."""
    return B.large_order(_m(spark, root).stg_orders)


def metric_food_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily number of orders with at least one food item."""
    return B.food_orders(_m(spark, root).orders_with_items)


def metric_orders_fill_nulls_with_zero(spark: SparkSession, root: str) -> DataFrame:
    """Daily number of orders on every spine day, 0 where there were none."""
    m = _m(spark, root)
    return B.orders_fill_nulls_with_zero(m.stg_orders, _spine(spark, m))


def metric_twice_orders_fill_nulls_with_0(spark: SparkSession, root: str) -> DataFrame:
    """Two times the zero-filled daily order count."""
    m = _m(spark, root)
    return B.twice_orders_fill_nulls_with_0(m.stg_orders, _spine(spark, m))


def metric_orders_last_7_days(spark: SparkSession, root: str) -> DataFrame:
    """Orders in the trailing seven days, on every spine day."""
    m = _m(spark, root)
    return B.orders_last_7_days(m.stg_orders, _spine(spark, m))


def metric_customers_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily number of distinct ordering customers."""
    return B.customers_with_orders(_m(spark, root).stg_orders)


def metric_new_customer(spark: SparkSession, root: str) -> DataFrame:
    """Daily number of distinct ordering customers whose lifetime type is new."""
    m = _m(spark, root)
    return B.new_customer(m.stg_orders, m.customers())


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Different customers who ordered in the last 7 and 30 days, for every day from the first order on."""
    m = _m(spark, root)
    return B.active_customers(m.stg_orders, _spine(spark, m))


def order_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of order value, per shop and for the whole chain."""
    return B.order_value_percentiles(_m(spark, root).stg_orders)


def predict_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's chance to order in the four weeks from ``PREDICTION_START``, and whether they did."""
    src = sources(spark, root)
    return returning_customers.returning_customers(src.customers, src.orders, PREDICTION_START)


def metric_tax_paid(spark: SparkSession, root: str) -> DataFrame:
    """Daily sum of tax paid."""
    return B.tax_paid(_m(spark, root).stg_orders)


def metric_locations_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Daily number of distinct shops that took an order."""
    return B.locations_with_orders(_m(spark, root).stg_orders)


def metric_average_tax_rate(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean shop tax rate by opening day."""
    return B.average_tax_rate(_m(spark, root).stg_locations)


def metric_customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime orders and spend of customers by the day of their first order (cohorts)."""
    return B.customer_lifetime(_m(spark, root).customers())


def new_customer_orders_result(spark: SparkSession, root: str) -> DataFrame:
    """Orders of new customers by customer name and day, before export."""
    m = _m(spark, root)
    return B.new_customer_orders(m.stg_orders, m.customers())


def publish_new_customer_orders(result: DataFrame, cache: bool = False) -> DataFrame:
    """Export as table ``new_customer_orders``, view ``new_customer_orders_view`` and
    alias ``new_customer_orders_export_alias``; return the rows read from the alias."""
    from shopworks.sources.sinks import export_query

    aliased = export_query(
        result, "new_customer_orders", export_as="table", alias="new_customer_orders_export_alias", cache=cache
    )
    export_query(result.sparkSession.table("new_customer_orders"), "new_customer_orders_view", export_as="view")
    return aliased


def new_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Saved query: orders of new customers by name and day, exported as table, view and alias."""
    return publish_new_customer_orders(new_customer_orders_result(spark, root))


def order_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Saved query over orders and customers, kept cached and exported as a table."""
    from shopworks.sources.sinks import export_query

    m = _m(spark, root)
    result = B.order_metrics(m.orders_with_items, materialize(m.customers(), "customers"))
    return export_query(result, "order_data_key_metrics", export_as="table", cache=True)


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Saved query: revenue by Monday-based week, exported as a table."""
    from shopworks.sources.sinks import export_query

    return export_query(B.weekly_revenue(_m(spark, root).order_items), "weekly_revenue", export_as="table")


def store_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, totals, tax and distinct customers by shop name and day."""
    m = _m(spark, root)
    return B.store_daily_sales(m.stg_orders, m.stg_locations)


def filtered_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Orders, order totals and revenue by day for one shop, filtered on its name."""
    m = _m(spark, root)
    return B.filtered_daily_metrics(m.stg_orders, m.order_items_with_location, m.stg_locations, FILTER_LOCATION)


def orders_by_customer_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders by the customer's country as it was when the order was placed."""
    from shopworks.plans.customer_views import orders_by_customer_country as report

    src = sources(spark, root)
    return report(src.orders, src.profiles())


def product_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Items sold and revenue per product and month."""
    from shopworks.plans.customer_views import product_monthly_revenue as report

    return report(_m(spark, root).order_items)


def customer_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of first-order-month cohorts."""
    from shopworks.plans.customer_views import customer_retention_by_cohort as report

    return report(_m(spark, root).stg_orders)


def supply_cost_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly supply cost of items sold, per supply."""
    from shopworks.plans.customer_views import supply_cost_by_month as report

    m = _m(spark, root)
    return report(m.order_items, m.stg_supplies)


def query_metrics(
    spark: SparkSession,
    root: str,
    metrics: tuple[str, ...] = ("orders", "food_orders", "revenue", "customers_with_orders"),
    dimensions: tuple[str, ...] = ("location_name", "customer_type"),
    grain: str | None = "month",
    where: Column | str | None = "is_drink_order",
) -> DataFrame:
    """Declared metrics by chosen dimensions, time grain and filter; by default those of drink orders by
    shop, customer type and month.  Names and columns are those of ``plans.retail_metrics.query_metrics``."""
    m = _m(spark, root)
    request = list(metrics), list(dimensions), grain, F.expr(where) if isinstance(where, str) else where
    customers = m.customers().select("customer_id", "customer_type", "count_lifetime_orders")
    orders = B.order_facts(m.orders_with_items, m.stg_locations, materialize(customers, "customers"))

    def facts(orders: DataFrame) -> dict[str, DataFrame]:
        return {"orders": orders, "items": B.item_facts(m.stg_order_items, m.stg_products, orders)}

    # Both facts read the stored orders, which hold what the request needs: columns left out are never shuffled.
    asked = B.columns_asked(facts(orders), *request) | {"order_id"}
    stored = materialize(orders.select(*[c for c in orders.columns if c.lower() in asked]), "order-facts")
    return B.query_metrics(facts(stored), *request)


def running_totals_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the trailing seven days and all-time revenue of every shop on every day."""
    m = _m(spark, root)
    shops = m.stg_locations.select("location_id").union(m.stg_orders.select("location_id")).distinct()
    spine = group_spine(shops, time_bounds(m.stg_orders, "ordered_at"), DAY)
    orders = B.running_totals(m.stg_orders, spine, F.count("*"), "orders_last_7_days", ["location_id"], days=7)
    revenue = B.running_totals(
        m.order_items_with_location, spine, F.sum("product_price"), "cumulative_revenue", ["location_id"]
    )
    return orders.join(revenue, ["location_id", DAY]).select(
        "location_id", DAY, "orders_last_7_days", F.col("cumulative_revenue").cast(B.SUM_MONEY).alias("cumulative_revenue")
    )
