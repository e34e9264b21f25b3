"""Streaming jobs, run to completion over the files present (``availableNow``).

Each job keeps its checkpoint and its table in one folder per source location, so a later call, also in a new
session, continues after the last committed batch.  A source file that was replaced makes the job start over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.jobs._common import stream_dir
from shopworks.session import configure
from shopworks.streaming.country_history import CountryHistoryStream
from shopworks.streaming.order_feed import OrderFeedStream
from shopworks.streaming.tweets import TweetStream


def _run(spark: SparkSession, stream_type: type, job: str, root: str, table: str):
    """Bring a stream up to date with the files of a source table."""
    configure(spark)
    source = f"{root}/{table}.parque[t]"  # as a pattern it can be one file or a folder of files
    stream = stream_type(spark, stream_dir(spark, job, root, source))
    stream.start(source).awaitTermination()
    return stream


def stream_order_feed(spark: SparkSession, root: str) -> DataFrame:
    """Consume the order feed as a stream; return the orders table upserted by id."""
    return _run(spark, OrderFeedStream, "order_feed_stream", root, "order_feed").orders()


def stream_stage_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Consume raw posts as a stream; return the staged posts table."""
    return _run(spark, TweetStream, "tweet_stream", root, "raw_tweets").table()


def stream_country_history(spark: SparkSession, root: str) -> DataFrame:
    """Consume saved customer profiles as a stream; return each customer's countries over time."""
    return _run(spark, CountryHistoryStream, "country_history", root, "profile_changes").history()
