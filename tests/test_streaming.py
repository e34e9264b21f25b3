"""Streams survive stops, restarts and replayed batches without loss or duplication."""

import glob
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopworks.sources.feed import split_order_feed
from shopworks.operators.ranking import first_per_key
from shopworks.plans.staging import stg_tweets
from shopworks.sources.read import read_source, read_table
from shopworks.streaming.order_feed import OrderFeedStream
from shopworks.streaming.tweets import TweetStream
from tests.conftest import data_dir, rows


def _chunks(df, order_col, n, folder):
    """Write a table as ``n`` files in arrival order, to be fed to a stream one by one."""
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, n + 1):
        path = os.path.join(folder, f"part{i:03d}")
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(path)
        paths.append(glob.glob(os.path.join(path, "*.parquet"))[0])
    return paths


def _drop_last_commit(checkpoint):
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_order_feed_stream_restarts(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = read_table(spark, data_dir("sf0.001"), "order_feed")
    files = _chunks(feed, "feed_seq", 4, os.path.join(work, "chunks"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    stream = OrderFeedStream(spark, os.path.join(work, "state"))
    for i, f in enumerate(files):
        os.link(f, os.path.join(source, f"feed{i:03d}.parquet"))
        stream.start(source, max_files_per_trigger=1).awaitTermination()  # stop after each arrival
        if i == 1:
            assert stream.compact() is not None  # fold the first batches into a snapshot
    _drop_last_commit(stream.checkpoint)  # the last batch is replayed on restart
    stream.start(source).awaitTermination()
    valid, rejected = split_order_feed(feed)
    want = first_per_key(valid, ["id"], [("feed_seq", "desc")]).select(*stream.orders().columns)
    assert rows(stream.orders()) == rows(want)
    assert stream.quarantine().count() == rejected.count()


def test_tweet_stream_exactly_once(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tweets = read_source(spark, data_dir("sf0.001"), "tweets")
    files = _chunks(tweets, "id", 3, os.path.join(work, "chunks"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    stream = TweetStream(spark, os.path.join(work, "state"))
    for i, f in enumerate(files):
        os.link(f, os.path.join(source, f"tweets{i:03d}.parquet"))
        stream.start(source).awaitTermination()
    stream.start(source).awaitTermination()
    assert rows(stream.table()) == rows(stg_tweets(tweets))
