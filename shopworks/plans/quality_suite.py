"""The declared data tests of the staging models and marts, and their report.

A test is a ``DataTest`` (name, model, kind and arguments).  ``violations``
returns a test's failing rows for inspection.  ``quality_report`` counts the
failures of every test with as few passes as possible: a model's uniqueness
test and all of its row-level tests (not NULL, expression) share one grouped
aggregate over the model; accepted values are one aggregate; each
relationship test is one join to the parent's keys, which are counted once for
this and for the parent's uniqueness test.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.operators import quality as Q

CUSTOMER_TYPES = ["new", "returning"]


@dataclass(frozen=True)
class DataTest:
    name: str
    model: str
    kind: str  # not_null | unique | accepted_values | relationships | expression_is_true
    column: str | None = None
    args: dict = field(default_factory=dict, hash=False, compare=False)


def _not_null(model: str, col: str) -> DataTest:
    return DataTest(f"not_null_{model}_{col}", model, "not_null", col)


def _unique(model: str, col: str) -> DataTest:
    return DataTest(f"unique_{model}_{col}", model, "unique", col)


def _related(model: str, col: str, parent: str, field_: str) -> DataTest:
    return DataTest(f"relationships_{model}_{col}__{field_}__{parent}", model, "relationships", col,
                    {"parent": parent, "field": field_})


def _expression(model: str, name: str, predicate) -> DataTest:
    return DataTest(f"expression_is_true_{model}_{name}", model, "expression_is_true", None, {"predicate": predicate})


def declared_tests() -> list[DataTest]:
    """The 28 declared tests."""
    tests: list[DataTest] = []
    for model, col in [("stg_customers", "customer_id"), ("stg_locations", "location_id"), ("stg_orders", "order_id")]:
        tests += [_not_null(model, col), _unique(model, col)]
    tests.append(_expression("stg_orders", "order_total_minus_tax_paid_equals_subtotal",
                             lambda: F.col("order_total") - F.col("tax_paid") == F.col("subtotal")))
    tests += [
        _not_null("stg_order_items", "order_item_id"),
        _not_null("stg_order_items", "order_id"),
        _unique("stg_order_items", "order_item_id"),
        _related("stg_order_items", "order_id", "stg_orders", "order_id"),
    ]
    for model, col in [("stg_products", "product_id"), ("stg_supplies", "supply_uuid"),
                       ("int_customers", "customer_surrogate_key"), ("order_items", "order_item_id")]:
        tests += [_not_null(model, col), _unique(model, col)]
    tests += [
        _related("order_items", "order_id", "orders", "order_id"),
        _not_null("orders", "order_id"),
        _unique("orders", "order_id"),
        _related("orders", "customer_id", "stg_customers", "customer_id"),
        _expression("orders", "order_items_subtotal_equals_subtotal",
                    lambda: F.col("order_items_subtotal") == F.col("subtotal")),
        _expression("orders", "order_total_equals_subtotal_plus_tax_paid",
                    lambda: F.col("order_total") == F.col("subtotal") + F.col("tax_paid")),
        _not_null("customers", "customer_id"),
        _unique("customers", "customer_id"),
        DataTest("accepted_values_customers_customer_type", "customers", "accepted_values", "customer_type",
                 {"values": CUSTOMER_TYPES}),
    ]
    return tests


def violations(test: DataTest, models: Mapping[str, DataFrame]) -> DataFrame:
    """The failing rows (or values) of one test."""
    df = models[test.model]
    if test.kind == "not_null":
        return Q.check_not_null(df, test.column)
    if test.kind == "unique":
        return Q.check_unique(df, test.column)
    if test.kind == "accepted_values":
        return Q.check_accepted_values(df, test.column, test.args["values"])
    if test.kind == "relationships":
        return Q.check_relationship(df, test.column, models[test.args["parent"]], test.args["field"])
    if test.kind == "expression_is_true":
        return Q.check_expression(df, test.args["predicate"]())
    raise ValueError(test.kind)


def _row_failure(test: DataTest) -> Column:
    """Failing-row count of a row-level test, as an aggregate over its model."""
    if test.kind == "not_null":
        return F.count_if(F.col(test.column).isNull())
    if test.kind == "expression_is_true":
        return F.count_if(~test.args["predicate"]())
    raise ValueError(test.kind)


ROW_KINDS = ("not_null", "expression_is_true")


def _model_counts(df: DataFrame, unique: DataTest | None, row_tests: list[DataTest]) -> DataFrame:
    """Failure counts of a model's row-level tests and its uniqueness test, reading the model once.

    With a uniqueness test the rows are first counted per key value (partial
    aggregation before the shuffle), together with each row-level failure
    count; a second, tiny aggregation sums the groups and counts the
    duplicated key values.
    """
    names = [t.name for t in row_tests]
    if unique is None:
        wide = df.agg(*[_row_failure(t).cast("bigint").alias(t.name) for t in row_tests])
    else:
        key = F.col(unique.column)
        groups = df.groupBy(key.alias("_key")).agg(
            F.count(F.lit(1)).alias("_n"), *[_row_failure(t).alias(t.name) for t in row_tests]
        )
        wide = groups.agg(
            F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1)).cast("bigint").alias(unique.name),
            *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names],
        )
        names = [unique.name, *names]
    return wide.unpivot([], names, "test_name", "failures")


def quality_report(models: Mapping[str, DataFrame], tests: list[DataTest] | None = None) -> DataFrame:
    """One row per test: test_name, model, kind, failures and 'pass' or 'fail'."""
    tests = tests or declared_tests()
    parent_keys = {(t.args["parent"], t.args["field"]) for t in tests if t.kind == "relationships"}
    counts: list[DataFrame] = []
    per_model: dict[str, tuple[list[DataTest], list[DataTest]]] = {}
    for t in tests:
        if t.kind in ROW_KINDS or (t.kind == "unique" and (t.model, t.column) not in parent_keys):
            rows_, uniques = per_model.setdefault(t.model, ([], []))
            (uniques if t.kind == "unique" else rows_).append(t)
        else:
            counts.append(
                violations(t, models).agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(t.name).alias("test_name"), "failures"
                )
            )
    for model, (row_tests, uniques) in per_model.items():
        first, *others = uniques or [None]
        counts.append(_model_counts(models[model], first, row_tests))
        for extra in others:
            counts.append(_model_counts(models[model], extra, []))
    meta = models[tests[0].model].sparkSession.createDataFrame(
        [(t.name, t.model, t.kind) for t in tests], "test_name string, model string, kind string"
    )
    found = reduce(DataFrame.unionByName, counts)
    return meta.join(found, "test_name", "left").select(
        "test_name", "model", "kind", "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def tested_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order mart rows with ``failed_tests``: the names of the order tests a row fails, NULL when it passes all.

    Every row of a repeated order id fails ``unique``.  A comparison with a NULL passes.  Only the ids that
    fail are joined to the orders: repeated order ids, and customer ids that no customer has.
    """
    repeated = orders.groupBy("order_id").agg(F.count("*").alias("_n")).where("_n > 1 AND order_id IS NOT NULL")
    unknown = orders.select("customer_id").where("customer_id IS NOT NULL").distinct().join(
        customers.select("customer_id"), "customer_id", "left_anti"
    )
    marked = orders.join(repeated.select("order_id", F.lit(True).alias("_repeated")), "order_id", "left").join(
        unknown.withColumn("_unknown", F.lit(True)), "customer_id", "left"
    )
    tests = {
        "not_null": F.col("order_id").isNull(),
        "unique": F.col("_repeated"),
        "relationships": F.col("_unknown"),
        "items_subtotal": F.col("order_items_subtotal") != F.col("subtotal"),
        "total": F.col("order_total") != F.col("subtotal") + F.col("tax_paid"),
    }
    failed = F.array_join(F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in tests.items()])), ", ")
    return marked.select(*[orders[c] for c in orders.columns], F.nullif(failed, F.lit("")).alias("failed_tests"))
