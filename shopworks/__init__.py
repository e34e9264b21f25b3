"""Retail analytics on Spark.

The package turns the raw point-of-sale tables of a chain of shops (customers,
orders, items, products, stores, supplies and customer posts) into typed
staging models, dimensional marts, incremental customer history, business
metrics and data-quality reports.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so the same code
runs on a laptop and on a cluster.

Layout:

* ``functions`` -- Column helpers (money, hashed keys, calendar, derived
  attributes).
* ``sources`` -- declared source schemas, typed reads, landing, sinks and the
  order-feed parser.
* ``operators`` -- generic operators: skew-safe ranking, incremental loads,
  type-2 history, metric composition and data tests.
* ``plans`` -- the retail models: staging, marts, landing rules, metrics,
  saved queries, customer loads and the quality suite.
* ``streaming`` -- Structured Streaming jobs for the order feed and posts.
* ``jobs`` -- ready-to-run entry points taking ``(spark, root)``, where
  ``root`` is the folder that holds the raw tables.
"""

__version__ = "0.1.0"
