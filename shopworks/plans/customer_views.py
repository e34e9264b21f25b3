"""Reports that read customer attributes as they were at the time of each order.

A customer's profile (country, email) changes between weekly extracts.  The
profile history is a type-2 table keyed by customer id; an order takes the
version valid at its order time through an as-of join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.functions.calendar import metric_time
from shopworks.operators.history import history_from_changes, join_as_of
from shopworks.operators.joins import hot_keys
from shopworks.operators.ranking import first_per_key

PROFILE_COLUMNS = ["customer_id", "customer_name", "customer_email", "customer_country_code", "customer_signup_at"]


def profile_history(profiles: DataFrame, check_cols=("customer_country_code",)) -> DataFrame:
    """Type-2 history per customer id from weekly extracts, versioned on the check columns.

    Each extract contributes one row per customer (the smallest email on
    ties); a new version starts when a check column differs from the
    customer's previous extract.
    """
    per_extract = first_per_key(
        profiles.select(*PROFILE_COLUMNS, "extracted_at"),
        ["customer_id", "extracted_at"],
        [("customer_email", "asc_nulls_last")],
    )
    return history_from_changes(per_extract, ["customer_id"], list(check_cols), "extracted_at")


def orders_by_customer_country(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Daily orders by the ordering customer's country at order time.

    Orders placed before the customer's first extract, or by customers
    without a profile, count under a NULL country.
    """
    history = profile_history(profiles).select("customer_id", "customer_country_code", "valid_from", "valid_to")
    facts = orders.select(F.col("customer").alias("customer_id"), "ordered_at", "id")
    # Customers with a large share of all orders are spread over several tasks.
    busiest = hot_keys(facts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")), "customer_id", "n")
    dated = join_as_of(facts, history, "customer_id", "ordered_at", hot_keys=busiest, spread_by=["id", "ordered_at"])
    return dated.groupBy(
        metric_time(F.col("ordered_at"), "day").alias("metric_time__day"), "customer_country_code"
    ).agg(F.count(F.lit(1)).alias("orders"))


def product_monthly_revenue(items: DataFrame) -> DataFrame:
    """Items sold and revenue per product and calendar month (items without a date form a NULL month)."""
    return items.groupBy(
        "product_id", "product_name", metric_time(F.col("ordered_at"), "month").alias("metric_time__month")
    ).agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.coalesce(F.sum("product_price"), F.lit(0).cast("decimal(19,2)")).alias("revenue"),
    )


def customer_retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders in each month from its first on.

    Orders are first reduced to distinct (customer, month) pairs, so a busy
    customer adds one row per month.  A customer's cohort is the month of
    their first dated order; ``months_since`` counts calendar months from it.
    """
    active = (
        orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
        .select("customer_id", metric_time(F.col("ordered_at"), "month").alias("active_month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("active_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "active_month",
        F.months_between("active_month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        "cohort_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def supply_cost_by_month(items: DataFrame, supplies: DataFrame) -> DataFrame:
    """Supply cost of the items sold per supply and month, through the bill of materials.

    Items are first counted per (product, month); each count is then matched
    to the supplies its product uses, so the join carries one row per
    product and month instead of one per item.
    """
    sold = items.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", metric_time(F.col("ordered_at"), "month").alias("metric_time__month")
    ).agg(F.count(F.lit(1)).alias("items_sold"))
    bom = supplies.where(F.col("product_id").isNotNull()).select("product_id", "supply_id", "supply_name", "supply_cost")
    return (
        sold.join(bom, "product_id")
        .groupBy("supply_id", "supply_name", "metric_time__month")
        .agg(
            F.sum("items_sold").alias("items_using"),
            F.sum(F.col("supply_cost") * F.col("items_sold")).cast("decimal(29,2)").alias("supply_cost"),
        )
    )
