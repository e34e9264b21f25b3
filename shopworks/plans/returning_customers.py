"""How likely each customer is to order in the coming weeks.

Customers are grouped by how often they have ordered and how much of that was recent.  A group's chance is the
share of its members who ordered in the four weeks that followed, counted over several past periods of the
same length, each looking only at what came before it.  Small groups lean on the coarser group that contains
them, and that one on all customers.  The counts are whole numbers, so the same orders always give the same
chances, and what is sent to all tasks is a table of at most a few hundred groups.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopworks.session import materialize

#: Length of a period, and how many past periods the shares are counted over.
PERIOD_DAYS = 28
PAST_PERIODS = 6
#: Periods before a point in time that count as recent.
RECENT_PERIODS = 3
#: A group's share counts as much as this many customers of the coarser group.
PRIOR_WEIGHT = 20.0

HABIT, RECENT = "habit", "recent"


def _level(count: Column) -> Column:
    """Small numbers as they are, larger ones in steps that grow with the number: at most 20 levels."""
    steps = F.floor(3 * F.log2(count / 3.0)) + 3
    return F.least(F.when(count <= 3, count).otherwise(steps), F.lit(19)).cast("int")


def visits_by_period(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Days with an order per customer and period before ``cutoff`` (1 is the latest), undated orders left out.

    Days are counted instead of rows, so a repeated or corrected order counts once, and an account with
    millions of orders comes down to one row per day before the rows are shuffled.
    """
    past = orders.where((F.col("ordered_at") < cutoff) & F.col("customer").isNotNull())
    ago = F.floor((F.unix_micros(cutoff) - F.unix_micros("ordered_at") - 1) / F.lit(PERIOD_DAYS * 86_400_000_000))
    days = past.select("customer", F.to_date("ordered_at").alias("day"), (ago + 1).cast("int").alias("period"))
    return days.distinct().groupBy("customer", "period").agg(F.count(F.lit(1)).alias("visits"))


def histories(customers: DataFrame, visits: DataFrame) -> DataFrame:
    """Each customer's group at the cut-off (``period`` 0) and at the start of each of the past periods.

    ``returned`` says whether the customer ordered in the period that began then; at the cut-off it is NULL.
    """
    def at(period: int) -> Column:
        earlier = F.col("period") > period
        recent = earlier & (F.col("period") <= period + RECENT_PERIODS)
        return F.struct(
            F.lit(period).alias("period"),
            _level(F.coalesce(F.sum(F.when(earlier, F.col("visits"))), F.lit(0))).alias(HABIT),
            _level(F.coalesce(F.sum(F.when(recent, F.col("visits"))), F.lit(0))).alias(RECENT),
            F.when(F.lit(period > 0), F.coalesce(F.max(F.col("period") == period), F.lit(False)).cast("int")).alias("returned"),
        )

    joined = customers.join(visits, customers["customer_id"] == visits["customer"], "left")
    views = joined.groupBy("customer_id").agg(F.array(*[at(p) for p in range(PAST_PERIODS + 1)]).alias("views"))
    return views.select("customer_id", F.inline("views"))


def return_chances(views: DataFrame) -> DataFrame:
    """Chance of an order in the period that begins, per level of habit and recent visits."""
    counts = views.groupBy(HABIT, RECENT).agg(
        F.coalesce(F.sum("returned"), F.lit(0)).alias("n"), F.count("returned").alias("of")
    )
    whole = views.agg(((F.coalesce(F.sum("returned"), F.lit(0)) + 1) / (F.count("returned") + 2)).alias("share")).scalar()
    same_habit = Window.partitionBy(HABIT)

    def leaning(n: Column, of: Column, coarser: Column) -> Column:
        return (n + PRIOR_WEIGHT * coarser) / (of + PRIOR_WEIGHT)

    by_habit = leaning(F.sum("n").over(same_habit), F.sum("of").over(same_habit), whole)
    return counts.withColumn("_habit", by_habit).select(
        HABIT, RECENT, leaning(F.col("n"), F.col("of"), F.col("_habit")).alias("order_probability")
    )


def returning_customers(customers: DataFrame, orders: DataFrame, cutoff: _dt.datetime | str) -> DataFrame:
    """Each customer's chance to order within ``PERIOD_DAYS`` of the cut-off, and whether they did.

    ``customers`` has the column ``id``, which may repeat; ``orders`` has ``customer`` and ``ordered_at``.  The
    chance rests on orders before the cut-off alone and is never NULL, also when there are none.
    """
    start = F.lit(cutoff).cast("timestamp")
    ids = customers.select(F.col("id").alias("customer_id")).distinct()
    views = materialize(histories(ids, visits_by_period(orders, start)), "customer-histories")
    ahead = (F.col("ordered_at") >= start) & (F.col("ordered_at") < start + F.make_dt_interval(F.lit(PERIOD_DAYS)))
    came = orders.where(ahead).select(F.col("customer").alias("customer_id"), F.lit(True).alias("_came")).distinct()
    return (
        views.where("period = 0").join(return_chances(views), [HABIT, RECENT]).join(came, "customer_id", "left")
        .select("customer_id", "order_probability", F.coalesce("_came", F.lit(False)).alias("has_ordered"))
    )
