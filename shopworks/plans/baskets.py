"""What is bought together, and what customers write about the products they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.functions.keys import row_id
from shopworks.plans.landing import flatten_order_items


def products_bought_together(items: DataFrame) -> DataFrame:
    """Orders that contain both of two products, and orders that contain each of them.

    Orders are reduced to their sets of products and equal sets are counted, so pairs are formed once per
    different basket instead of once per order.  Items without a sku or an order are ignored.
    """
    known = items.where(F.col("sku").isNotNull() & F.col("order_id").isNotNull())
    baskets = known.groupBy("order_id").agg(F.array_sort(F.collect_set("sku")).alias("skus"))
    baskets = baskets.groupBy("skus").agg(F.count("*").alias("n"))
    # Each product is also paired with itself, which counts the orders that contain it.
    partners = F.transform("skus", lambda a, i: F.transform(
        F.slice("skus", i + 1, F.size("skus")), lambda b: F.struct(a.alias("a"), b.alias("b"))
    ))
    pairs = baskets.select("n", F.inline(F.flatten(partners))).groupBy("a", "b").agg(F.sum("n").alias("n"))
    own = pairs.where("a = b")
    with_a = own.select(F.col("a").alias("product_id_a"), F.col("n").alias("orders_with_a"))
    with_b = own.select(F.col("b").alias("product_id_b"), F.col("n").alias("orders_with_b"))
    together = pairs.where("a <> b").toDF("product_id_a", "product_id_b", "orders_together")
    return together.join(with_a, "product_id_a").join(with_b, "product_id_b").select(
        "product_id_a", "product_id_b", "orders_together", "orders_with_a", "orders_with_b"
    )


def plain_text(text: Column | str) -> Column:
    """Lower-cased text with every run of blanks, tabs and line breaks as one blank."""
    return F.lower(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def post_product_mentions(tweets: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Posts that name each product, and those among them whose author had bought it by then.

    A product is named by any of its listed names, anywhere in the text, in any letter case.  The menu (a few
    dozen names) goes to every task as one value, so posts are read once and only mentions are shuffled.
    Purchases are reduced to the first day on which a customer bought a product.
    """
    names = products.select(F.col("sku").alias("product_id"), F.trim(plain_text("name")).alias("name"))
    names = names.where("product_id IS NOT NULL AND name <> ''").distinct()
    menu = names.agg(F.collect_list(F.struct("product_id", "name"))).scalar()
    posts = tweets.select("id", "user_id", F.to_date("tweeted_at").alias("posted_on"), plain_text("content").alias("text"))
    named = posts.select("*", F.inline(menu)).where(F.contains(F.col("text"), F.col("name")))
    mentions = named.select("id", "user_id", "posted_on", "product_id")
    bought = (
        orders.where("customer IS NOT NULL AND ordered_at IS NOT NULL")
        .select(F.col("id").alias("order_id"), F.col("customer").alias("user_id"), F.to_date("ordered_at").alias("day"))
        .join(items.select("order_id", F.col("sku").alias("product_id")), "order_id")
        .groupBy("user_id", "product_id").agg(F.min("day").alias("first_bought"))
    )
    per_post = mentions.join(bought, ["user_id", "product_id"], "left").groupBy("product_id", "id").agg(
        F.max(F.coalesce(F.col("first_bought") <= F.col("posted_on"), F.lit(False))).alias("by_buyer")
    )
    counts = per_post.groupBy("product_id").agg(F.count("*").alias("posts"), F.count_if("by_buyer").alias("posts_by_buyers"))
    return names.select("product_id").distinct().join(counts, "product_id", "left").select(
        "product_id", F.coalesce("posts", F.lit(0)).alias("posts"), F.coalesce("posts_by_buyers", F.lit(0)).alias("posts_by_buyers")
    )


def land_baskets(baskets: DataFrame, items_path: str) -> DataFrame:
    """Append the items of order baskets to the items landing folder; returns the landed items.

    ``baskets`` has ``order_id`` and a list ``items`` of skus, which carry no id.  An item's id follows from
    its order and its position in the basket, so landing a basket again adds no rows.
    """
    spark = baskets.sparkSession
    landed = flatten_order_items(baskets).select(row_id("order_id", "position").alias("id"), "order_id", "sku")
    landed.limit(0).write.mode("append").parquet(items_path)  # a first landing finds an empty table
    known = spark.read.parquet(items_path).select("id")
    landed.join(known, "id", "left_anti").write.mode("append").parquet(items_path)
    return spark.read.parquet(items_path)
