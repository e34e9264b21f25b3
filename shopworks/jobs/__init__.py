"""Ready-to-run jobs.

Each job takes ``(spark, root)``: a session and the folder holding the raw
tables (``raw_orders.parquet``, ``order_feed.parquet`` and so on).  It reads
what it needs, runs the models and returns a DataFrame.  Jobs that store
tables write below the session's shared folder (``spark.checkpoint.dir``),
in a fresh folder per run.
"""
