"""The full build: staging, customer table, marts, time spine and data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.jobs._common import file_stamps, location_key, sources, state_dir
from shopworks.jobs.quality import model_frames
from shopworks.operators.metrics import time_bounds, time_spine
from shopworks.plans.customer_loads import KEY, SIGNUP
from shopworks.plans.marts import CUSTOMER_MART_COLUMNS, mart_customers, mart_orders
from shopworks.plans.models import RetailModels
from shopworks.plans.quality_suite import quality_report
from shopworks.plans.refresh import (
    SEQUENCE,
    apply_deliveries,
    changed_customers,
    delivered_orders,
    orders_of_customers,
    refresh_customers,
    refresh_orders,
)
from shopworks.plans.saved_queries import SavedQueryResults
from shopworks.plans.staging import stg_orders
from shopworks.plans.docs import MART_DOCS
from shopworks.session import materialize, new_run_dir, run_concurrently, store
from shopworks.sources.feed import split_order_feed
from shopworks.sources.read import source_path
from shopworks.sources.sinks import export_query, materialize_table, point_table, replace_table, write_partitioned

STAGING_MODELS = ["stg_customers", "stg_locations", "stg_orders", "stg_order_items", "stg_products", "stg_supplies"]
MARTS_DATABASE = "marts"


def build_marts(spark: SparkSession, root: str, database: str = MARTS_DATABASE) -> DataFrame:
    """Build everything from the raw tables and return the customer mart.

    Staging models are published as views; the customer table is written
    partitioned by sign-up day and sorted by key; the six marts and the daily
    time spine are stored as described tables in ``database``, followed by the
    data-test results.
    """
    m = RetailModels(sources(spark, root))
    models = model_frames(m)
    for name in STAGING_MODELS:
        models[name].createOrReplaceTempView(name)

    run = new_run_dir(spark, "build")
    int_customers = models["int_customers"]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    # The order mart and the tests read the stored items.
    items = materialize_table(m.order_items, f"{database}.order_items", *MART_DOCS["order_items"])
    marts = {
        "orders": mart_orders(m.stg_orders, items),
        "customers": mart_customers(int_customers, m.stg_orders),
        "locations": m.locations,
        "products": m.products,
        "supplies": m.supplies,
        "time_spine": time_spine(spark, time_bounds(m.stg_orders, "ordered_at")),
    }
    # The writes are independent: submit them together so their fixed costs overlap.
    writes = {
        name: (lambda n=name, df=df: materialize_table(df, f"{database}.{n}", *MART_DOCS[n]))
        for name, df in marts.items()
    }
    writes["int_customers"] = lambda: write_partitioned(int_customers, f"{run}/int_customers", SIGNUP, [KEY], grain="day")
    run_concurrently(writes)
    stored = {name: spark.table(f"{database}.{name}") for name in marts}
    models.update(order_items=items, orders=stored["orders"], customers=stored["customers"])
    models["int_customers"] = spark.read.schema(int_customers.schema).parquet(f"{run}/int_customers")

    replace_table(quality_report(models), f"{database}.data_test_results")
    return stored["customers"].select(*CUSTOMER_MART_COLUMNS)


def refresh_marts(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Apply the order feed to the landed orders and bring the stored order and customer marts up to date.

    The marts are built once in ``database``, by default one for each state of the raw tables, so that a change
    of customers, items, products, supplies or orders leads to a new build.  Then the valid deliveries replace or add
    their orders, invalid ones are quarantined, and the customers concerned are computed again.  Each table is
    written to a fresh folder before it takes the place of the old one, and the orders, which record what
    was applied, come last: a refresh that stops midway is repeated in full, and repeating a finished one
    leaves orders and marts as they are.  Returns the customer mart.
    """
    src = sources(spark, root)
    m = RetailModels(src)
    raw = (source_path(src.root, name) for name in ("customers", "orders", "items", "products", "supplies"))
    database = database or f"marts_{location_key(f'{root} {sorted(file_stamps(spark, *raw).items())}')}"
    names = {name: f"{database}.{name}" for name in ("orders", "customers", "landed_orders", "rejected_deliveries")}
    refreshed_before = spark.catalog.tableExists(names["landed_orders"])
    if refreshed_before:
        before = spark.table(names["landed_orders"])
    else:
        build_marts(spark, root, database)
        before = src.orders.withColumn(SEQUENCE, F.lit(None).cast("bigint"))

    valid, rejected = split_order_feed(src.feed())
    replace_table(rejected, names["rejected_deliveries"])
    valid = materialize(valid, "valid-deliveries")  # read twice below; parsing costs more than reading
    delivered = materialize(delivered_orders(before, apply_deliveries(before, valid)), "delivered-orders")
    if refreshed_before and delivered.isEmpty():
        return spark.table(names["customers"]).select(*CUSTOMER_MART_COLUMNS)
    folders = {"landed_orders": store(apply_deliveries(before, delivered), "landed-orders")}
    after = spark.read.parquet(folders["landed_orders"])
    changed = materialize(changed_customers(before, delivered), "changed-customers")
    orders, customers = (spark.table(names[name]) for name in ("orders", "customers"))
    now = materialize(orders_of_customers(stg_orders(after), changed), "orders-of-changed-customers")
    new = stg_orders(delivered)
    refreshed = run_concurrently({
        "orders": lambda: store(
            refresh_orders(orders, now, new, m.stg_order_items, m.stg_products, m.stg_supplies, changed), "orders"
        ),
        "customers": lambda: store(refresh_customers(customers, now, changed), "customers"),
    })
    for name, folder in (refreshed | folders).items():  # the landed orders last
        point_table(spark, names[name], folder)
    return spark.table(names["customers"]).select(*CUSTOMER_MART_COLUMNS)


def refresh_saved_queries(spark: SparkSession, root: str) -> DataFrame:
    """Apply the order feed to the stored results of the saved queries and return the orders of new customers.

    The results are built once for each state of the raw tables and then kept by signed changes, so a refresh
    reads the orders that the new deliveries concern and repeating it changes nothing.  All three are published
    as views: ``current_new_customer_orders``, ``current_order_metrics`` and ``current_weekly_revenue``.
    """
    src = sources(spark, root)
    raw = (source_path(src.root, name) for name in ("customers", "orders", "items", "products", "supplies"))
    state = state_dir(spark, "saved_queries", f"{root} {sorted(file_stamps(spark, *raw).items())}")
    results = SavedQueryResults(spark, state, RetailModels(src))
    valid, _ = split_order_feed(src.feed())
    results.refresh(valid)
    export_query(results.order_metrics(), "current_order_metrics", export_as="view")
    export_query(results.weekly_revenue(), "current_weekly_revenue", export_as="view")
    return export_query(results.new_customer_orders(), "current_new_customer_orders", export_as="view")
