"""Business metrics of the shops and their saved queries.

Each metric is a small composition of the generic operators in
``shopworks.operators.metrics`` over one of three facts: order rows (from
staged orders or the order mart), item rows (the item mart) and customers
(the customer mart).  Daily metrics group by the UTC day of the fact's time,
with NULL times forming their own group.

Where several metrics come from the same fact they are computed in one
aggregation (one scan, one shuffle) and aligned with the NULL-safe full outer
join only across facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.functions.calendar import metric_time
from shopworks.functions.money import MONEY
from shopworks.operators import metrics as K
from shopworks.operators.joins import hot_keys, salted_join
from shopworks.operators.percentiles import exact_percentiles

DAY = K.DAY


def _zero():
    """Zero dollars, typed like prices so sums keep their decimal type."""
    return F.lit(0).cast(MONEY)
SUM_MONEY = "decimal(29,2)"  # a sum of money keeps the width of a sum of decimal(19,2)
LARGE_ORDER_DOLLARS = 20


def _day(col: str = "ordered_at") -> Column:
    return metric_time(F.col(col), "day").alias(DAY)


# --- item facts ---------------------------------------------------------------------------

def revenue(items: DataFrame, grain: str = "day") -> DataFrame:
    """Sum of item prices (tax excluded); 0 instead of NULL when no price is known."""
    period = K.time_column(grain)
    return items.groupBy(metric_time(F.col("ordered_at"), grain).alias(period)).agg(
        F.coalesce(F.sum("product_price"), _zero()).alias("revenue")
    )


def food_revenue(items: DataFrame) -> DataFrame:
    return K.simple_metric(
        items, F.sum(F.when(F.col("is_food_item") == 1, F.col("product_price")).otherwise(_zero())), "food_revenue", [_day()]
    )


def drink_revenue(items: DataFrame) -> DataFrame:
    return K.simple_metric(
        items, F.sum(F.when(F.col("is_drink_item") == 1, F.col("product_price")).otherwise(_zero())), "drink_revenue", [_day()]
    )


def average_revenue(items: DataFrame) -> DataFrame:
    """Mean item price as one double division of exact sums."""
    return K.simple_metric(items, K.ratio(F.sum("product_price"), F.count("product_price")), "average_revenue", [_day()])


def median_revenue(items: DataFrame, accuracy: int = 10000, exact: bool = False) -> DataFrame:
    """Median item price: an observed price within 1/accuracy of rank n/2, or exactly at rank ceil(n/2).

    ``percentile_approx`` keeps a fixed-size sketch per group, and the exact median is selected over counts
    of prices, so a busy day never needs all of its prices in one task.
    """
    if exact:
        priced = items.select(_day(), "product_price")
        return exact_percentiles(priced, "product_price", {"median_revenue": 0.5}, [DAY]).select(DAY, "median_revenue")
    return K.simple_metric(
        items, F.percentile_approx("product_price", 0.5, accuracy).cast(MONEY), "median_revenue", [_day()]
    )


def food_revenue_pct(items: DataFrame) -> DataFrame:
    """Food revenue / revenue as a fraction between 0 and 1; NULL when revenue is 0."""
    food = F.sum(F.when(F.col("is_food_item") == 1, F.col("product_price")).otherwise(_zero()))
    total = F.coalesce(F.sum("product_price"), _zero())
    return K.simple_metric(items, K.ratio(food, total), "food_revenue_pct", [_day()])


def cumulative_revenue(items: DataFrame, spine: DataFrame) -> DataFrame:
    """All-time running revenue on every spine day (items without a day are ignored)."""
    daily = (
        items.where(F.col("ordered_at").isNotNull())
        .groupBy(_day())
        .agg(F.sum("product_price").alias("day_revenue"))
    )
    days = spine.select(F.col("date_day").alias(DAY))
    running = K.running_total(daily, days, DAY, "day_revenue", "cumulative_revenue")
    return running.select(DAY, F.col("cumulative_revenue").cast(SUM_MONEY).alias("cumulative_revenue"))


def cumulative_revenue_by_month(items: DataFrame, spine: DataFrame) -> DataFrame:
    """The running revenue of each month's first spine day."""
    return K.first_in_period(cumulative_revenue(items, spine), DAY, "cumulative_revenue", "month")


def revenue_growth_mom(items: DataFrame, spine: DataFrame) -> DataFrame:
    """(rev(m) - rev(m-1)) * 100 / rev(m-1) per spine month; NULL for the first month or a zero base."""
    month = K.time_column("month")
    months = K.period_spine(spine, "month")
    monthly = revenue(items.where(F.col("ordered_at").isNotNull()), "month")
    dense = K.join_to_spine(months, monthly, month, fill={"revenue": 0})
    with_prev = K.offset_join(dense, month, "revenue", months=1, name="revenue_prev")
    growth = K.ratio((F.col("revenue") - F.col("revenue_prev")) * 100, F.col("revenue_prev"))
    return with_prev.select(month, growth.alias("revenue_growth_mom"))


def weekly_revenue(items: DataFrame) -> DataFrame:
    """Revenue by week starting on Monday."""
    return revenue(items, "week")


# --- order facts --------------------------------------------------------------------------

def order_total(orders: DataFrame) -> DataFrame:
    return K.simple_metric(orders, F.sum("order_total"), "order_total", [_day()])


def tax_paid(orders: DataFrame) -> DataFrame:
    return K.simple_metric(orders, F.sum("tax_paid"), "tax_paid", [_day()])


def orders_count(orders: DataFrame) -> DataFrame:
    """Number of order rows (defined as a sum of 1)."""
    return K.simple_metric(orders, F.count(F.lit(1)), "orders", [_day()])


def large_order(orders: DataFrame) -> DataFrame:
    """Orders with a total of 20 dollars or more."""
    return K.filtered_metric(
        orders, F.count(F.lit(1)), "large_order", F.col("order_total") >= LARGE_ORDER_DOLLARS, [_day()]
    )


def food_orders(orders_mart: DataFrame) -> DataFrame:
    return K.filtered_metric(orders_mart, F.count(F.lit(1)), "food_orders", F.col("is_food_order"), [_day()])


def order_cost(orders_mart: DataFrame) -> DataFrame:
    return K.simple_metric(orders_mart, F.sum("order_cost").cast(SUM_MONEY), "order_cost", [_day()])


def customers_with_orders(orders: DataFrame) -> DataFrame:
    return K.simple_metric(orders, F.count_distinct("customer_id"), "customers_with_orders", [_day()])


def active_customers(orders: DataFrame, spine: DataFrame) -> DataFrame:
    """Different customers who ordered in the trailing 7 and 30 days, on every spine day."""
    days = spine.select(F.col("date_day").alias(DAY))
    windows = {"customers_last_7_days": 7, "customers_last_30_days": 30}
    return K.trailing_distinct(orders.select("customer_id", _day()), days, DAY, "customer_id", windows)


def order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Median and 90th percentile of the order total of every shop and, with NULL as shop, of the whole chain."""
    wanted = {"median_order_total": 0.5, "p90_order_total": 0.9}
    return exact_percentiles(orders, "order_total", wanted, ["location_id"], count="orders", with_total=True)


def locations_with_orders(orders: DataFrame) -> DataFrame:
    return K.simple_metric(orders, F.count_distinct("location_id"), "locations_with_orders", [_day()])


def _daily_order_counts(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("ordered_at").isNotNull()).groupBy(_day()).agg(F.count(F.lit(1)).alias("n"))


def orders_fill_nulls_with_zero(orders: DataFrame, spine: DataFrame) -> DataFrame:
    days = spine.select(F.col("date_day").alias(DAY))
    dense = K.join_to_spine(days, _daily_order_counts(orders), DAY, fill={"n": 0})
    return dense.select(DAY, F.col("n").alias("orders_fill_nulls_with_zero"))


def twice_orders_fill_nulls_with_0(orders: DataFrame, spine: DataFrame) -> DataFrame:
    """Derived metric: 2 * orders_fill_nulls_with_zero."""
    base = orders_fill_nulls_with_zero(orders, spine)
    return base.select(DAY, (F.col("orders_fill_nulls_with_zero") * 2).alias("twice_orders_fill_nulls_with_0"))


def orders_last_7_days(orders: DataFrame, spine: DataFrame) -> DataFrame:
    days = spine.select(F.col("date_day").alias(DAY))
    return K.trailing_total(_daily_order_counts(orders), days, DAY, "n", "orders_last_7_days", days=7)


def order_gross_profit(items: DataFrame, orders_mart: DataFrame) -> DataFrame:
    """Item revenue minus order supply cost, aligned by day across the two facts."""
    aligned = K.align_metrics([revenue(items), order_cost(orders_mart)], [DAY])
    return aligned.select(DAY, (F.col("revenue") - F.col("order_cost")).alias("order_gross_profit"))


def new_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct ordering customers per day whose lifetime type is 'new'.

    Orders are first reduced to distinct (customer, day) pairs, so the join
    to customers carries at most one row per customer and day.
    """
    pairs = orders.where(F.col("customer_id").isNotNull()).select("customer_id", _day()).distinct()
    new_ids = customers.where(F.col("customer_type") == "new").select("customer_id").distinct()
    matched = pairs.join(new_ids, "customer_id", "left_semi")
    return K.simple_metric(matched, F.count_distinct("customer_id"), "new_customer", [DAY])


# --- shops and customers ------------------------------------------------------------------

def average_tax_rate(locations: DataFrame) -> DataFrame:
    """Unweighted mean tax rate by opening day."""
    return K.simple_metric(
        locations, K.ratio(F.sum("tax_rate"), F.count("tax_rate")), "average_tax_rate", [_day("opened_at")]
    )


def customer_lifetime(customers: DataFrame) -> DataFrame:
    """Lifetime sums by the day of each customer's first order (cohorts)."""
    return customers.groupBy(_day("first_ordered_at")).agg(
        F.sum("count_lifetime_orders").alias("count_lifetime_orders"),
        F.sum("lifetime_spend_pretax").cast(SUM_MONEY).alias("lifetime_spend_pretax"),
        F.sum("lifetime_spend").cast(SUM_MONEY).alias("lifetime_spend"),
    )


# --- saved queries and multi-metric queries -----------------------------------------------

def new_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of 'new' customers by customer name and day.

    Orders are pre-aggregated per (customer, day) before the join, so a
    customer with many orders adds one row per day to the shuffle.
    """
    per_day = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", _day())
        .agg(F.count(F.lit(1)).alias("n"))
    )
    new = customers.where(F.col("customer_type") == "new").select("customer_id", "customer_name")
    joined = per_day.join(new, "customer_id", "inner")
    return joined.groupBy("customer_name", DAY).agg(F.sum("n").cast("bigint").alias("orders"))


def order_metrics(orders_mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Order total, order count, large orders and food orders per order, day and customer.

    The join of orders to customers is salted for customers with a large share
    of all orders (taken from the customer mart's own order counts), so a house
    account does not put its orders on one task.
    """
    attrs = customers.select(
        "customer_id",
        "customer_name",
        "customer_type",
        metric_time(F.col("first_ordered_at"), "day").alias("first_ordered_day"),
    )
    hot = hot_keys(customers, "customer_id", "count_lifetime_orders")
    joined = salted_join(orders_mart, attrs, "customer_id", hot, ["order_id"])
    large = F.col("order_total") >= LARGE_ORDER_DOLLARS
    return joined.groupBy("order_id", _day(), "customer_name", "customer_type", "first_ordered_day").agg(
        F.sum("order_total").alias("order_total"),
        F.count(F.lit(1)).alias("orders"),
        F.nullif(F.count_if(large), F.lit(0)).alias("large_order"),
        F.nullif(F.count_if(F.col("is_food_order")), F.lit(0)).alias("food_orders"),
    )


def store_daily_sales(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Orders, totals, tax and distinct customers by shop name and day, in one aggregation."""
    names = locations.groupBy("location_id").agg(F.min("location_name").alias("location_name"))  # a shop may be listed twice
    joined = orders.join(names, "location_id", "left")
    return joined.groupBy("location_name", _day()).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").alias("order_total"),
        F.sum("tax_paid").alias("tax_paid"),
        F.count_distinct("customer_id").alias("customers_with_orders"),
    )


def filtered_daily_metrics(
    orders: DataFrame, items_with_location: DataFrame, locations: DataFrame, location_name: str
) -> DataFrame:
    """Orders, order totals and revenue per day for one shop name, which is filtered on but not grouped."""
    names = locations.select("location_id", F.col("location_name").alias("location__location_name")).where(
        F.col("location__location_name") == location_name
    ).distinct()
    shop = F.col("location__location_name") == location_name
    return K.query_metrics(
        [
            (orders.join(names, "location_id", "left"),
             {"orders": F.count(F.lit(1)), "order_total": F.sum("order_total")}),
            (items_with_location.join(names, "location_id", "left"),
             {"revenue": F.coalesce(F.sum("product_price"), _zero())}),
        ],
        group_by=[_day()],
        where=shop,
    ).select(DAY, "orders", "order_total", "revenue")


# --- metrics on request -------------------------------------------------------------------

#: Metrics that can be asked for by name: the fact they are measured on and their aggregate.
METRICS = {
    "orders": ("orders", lambda: F.count(F.lit(1))),
    "order_total": ("orders", lambda: F.sum("order_total")),
    "tax_paid": ("orders", lambda: F.sum("tax_paid")),
    "order_cost": ("orders", lambda: F.sum("order_cost").cast(SUM_MONEY)),
    "large_order": ("orders", lambda: F.nullif(F.count_if(F.col("order_total") >= LARGE_ORDER_DOLLARS), F.lit(0))),
    "food_orders": ("orders", lambda: F.nullif(F.count_if(F.col("is_food_order")), F.lit(0))),
    "customers_with_orders": ("orders", lambda: F.count_distinct("customer_id")),
    "locations_with_orders": ("orders", lambda: F.count_distinct("location_id")),
    "revenue": ("items", lambda: F.coalesce(F.sum("product_price"), _zero())),
    "food_revenue": ("items", lambda: F.sum(F.when(F.col("is_food_item") == 1, F.col("product_price")).otherwise(_zero()))),
    "drink_revenue": ("items", lambda: F.sum(F.when(F.col("is_drink_item") == 1, F.col("product_price")).otherwise(_zero()))),
    "median_revenue": ("items", lambda: F.percentile_approx("product_price", 0.5, 10000).cast(MONEY)),
}


def order_facts(orders_mart: DataFrame, locations: DataFrame, customers: DataFrame) -> DataFrame:
    """Order mart rows with the dimensions to group and filter by: ``location_name`` and ``customer_type``.

    Shops listed several times take their smallest name; ``customers`` has one row per customer.
    """
    names = locations.groupBy("location_id").agg(F.min("location_name").alias("location_name"))
    types = customers.select("customer_id", "customer_type")
    named = orders_mart.join(names, "location_id", "left")
    return salted_join(named, types, "customer_id", hot_keys(customers, "customer_id", "count_lifetime_orders"), ["order_id"])


def item_facts(stg_order_items: DataFrame, stg_products: DataFrame, orders: DataFrame) -> DataFrame:
    """Items with their product's price and type and every attribute of the order they belong to."""
    products = stg_products.select("product_id", "product_price", "is_food_item", "is_drink_item")
    return stg_order_items.join(products, "product_id", "left").join(orders, "order_id", "left")


def _asked(metrics: list[str]) -> dict[str, dict[str, Column]]:
    """The aggregates of the named metrics, by the fact they are measured on."""
    wanted: dict[str, dict[str, Column]] = {}
    for name in metrics:
        fact, aggregate = METRICS[name]
        wanted.setdefault(fact, {})[name] = aggregate()
    return wanted


def _grouping(dimensions: list[str], grain: str | None) -> list[Column]:
    period = [metric_time(F.col("ordered_at"), grain).alias(K.time_column(grain))] if grain else []
    return [*map(F.col, dimensions), *period]


def columns_asked(
    facts: dict[str, DataFrame], metrics: list[str], dimensions: list[str], grain: str | None = None,
    where: Column | None = None,
) -> set[str]:
    """Names, in lower case, of the fact columns that ``query_metrics`` reads for the same request.

    Spark's analyzer resolves them, so a filter may be any expression.
    """
    names: set[str] = set()
    for fact, aggregates in _asked(metrics).items():
        steps = [facts[fact].groupBy(*_grouping(dimensions, grain)).agg(*aggregates.values())]
        if where is not None:
            steps.append(facts[fact].where(where))
        for step in steps:
            read = step._jdf.queryExecution().analyzed().references().toSeq()
            names |= {read.apply(i).name().lower() for i in range(read.size())}
    return names


def query_metrics(
    facts: dict[str, DataFrame], metrics: list[str], dimensions: list[str], grain: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Any of ``METRICS`` by any columns of the facts, at a time grain, for the rows that pass a filter.

    ``facts`` holds ``orders`` and ``items`` (see ``order_facts`` and ``item_facts``).  One row per
    combination present in a fact, NULLs grouping together.
    """
    wanted = _asked(metrics)
    found = K.query_metrics([(facts[x], a) for x, a in wanted.items()], _grouping(dimensions, grain), where)
    return found.select(*dimensions, *([K.time_column(grain)] if grain else []), *metrics)


def running_totals(
    facts: DataFrame, spine: DataFrame, measure: Column, name: str, group_by: list[str], days: int | None = None
) -> DataFrame:
    """A measure summed over the trailing ``days`` (all days so far if None), per group and spine day.

    ``spine`` has one row per group and day.  Facts are first summed per group and day, so what the windows
    order is bounded by the calendar.
    """
    daily = facts.where(F.col("ordered_at").isNotNull()).groupBy(*group_by, _day()).agg(measure.alias("_value"))
    if days is None:
        return K.running_total(daily, spine, DAY, "_value", name, group_by)
    return K.trailing_total(daily, spine, DAY, "_value", name, days, group_by)
