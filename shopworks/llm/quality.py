"""Document quality by hierarchical empirical Bayes.

A classifier weighs what a text itself shows.  Texts of one site, and of one section of it, tend to be
alike, so the evidence is also averaged per site and per section.  A section with few documents is
shrunk towards its site, and a site with few documents towards all; how strongly follows from how much
sites and sections really differ.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.llm.tables import read_table
from shopworks.session import materialize

#: Labelled documents that the classifier is fitted on at most, in order of a hash of their id.
MOST_EXAMPLES = 20_000
#: Chances are kept this far from 0 and 1.
LEAST_CHANCE = 1e-3
FEATURES = ("size", "distinct", "symbols", "capitals", "digits", "word_length", "repeated_lines", "line_length")


def text_features(text: Column) -> list[Column]:
    """Shares and averages that tell prose from junk."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")

    def share(kept: str) -> Column:
        return F.length(F.regexp_replace(text, kept, "")) / length

    values = [
        F.log1p(F.length(text)),
        F.size(F.array_distinct(words)) / F.sqrt(F.size(words)),
        share(r"[\p{L}\p{N}\s.,]+"),
        share(r"[^\p{Lu}]+"),
        share("[^0-9]+"),
        F.length(text) / F.size(words),
        1 - F.size(F.array_distinct(lines)) / F.size(lines),
        F.log1p(F.length(text) / F.size(lines)),
    ]
    return [v.cast("double").alias(name) for v, name in zip(values, FEATURES)]


def _log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def _shrunk(table: DataFrame, keys: list[str], parent: Column) -> DataFrame:
    """Posterior mean ``chance`` per group: its documents' evidence and the parent's as so many more documents.

    That number is the ratio of the spread within groups to the spread between them (at least 1).
    """
    groups = table.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    spread = groups.where("n > 1").agg(
        F.avg(F.greatest(F.col("squares") / F.col("n") - (F.col("total") / F.col("n")) ** 2, F.lit(0.0))).alias("within"),
        F.coalesce(F.var_samp(F.col("total") / F.col("n")), F.lit(0.0)).alias("between"),
    ).first()
    weight = min(max((spread["within"] or 0.0) / max(spread["between"] or 0.0, 1e-6), 1.0), 1e4)
    return groups.withColumn("weight", F.lit(weight)).withColumn("parent", parent)


def rate_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """Chance that each document is of good quality, from its text, its site and the section of the site.

    Returns ``doc_id``, ``evidence`` (from the text alone), ``site_prior``, ``section_prior``, ``score`` and
    ``keep`` (score of 0.5 or more).  NULL sites and sections are groups of their own; NULL texts count as
    empty; without labels of both kinds the evidence is their share, or 0.5 if there are none.
    """
    rated = docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"), *text_features(F.col("text")))
    rated = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rated).drop(*FEATURES)
    rated = materialize(rated, "quality-features")
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    examples = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES)
    examples = materialize(rated.join(F.broadcast(examples), "doc_id").select("features", "label"), "quality-examples")
    share = examples.agg(F.avg("label")).first()[0]
    if share is None or not 0 < share < 1:
        rated = rated.withColumn("evidence", F.lit(0.5 if share is None else float(share)))
    else:
        model = LogisticRegression(labelCol="label", regParam=1e-3, maxIter=50).fit(examples)
        rated = model.transform(rated).withColumn("evidence", vector_to_array("probability")[1])
    rated = rated.select("doc_id", "site", "section", F.greatest(F.least("evidence", F.lit(1 - LEAST_CHANCE)), F.lit(LEAST_CHANCE)).alias("evidence"))
    sums = materialize(rated.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares")), "quality-sums")
    whole = sums.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    chance = (F.col("total") + F.col("weight") * F.col("parent")) / (F.col("n") + F.col("weight"))
    sites = _shrunk(sums, ["site"], F.lit(float(whole))).select(F.col("site").alias("of_site"), chance.alias("site_prior"))
    sections = _shrunk(sums, ["site", "section"], F.lit(0.0)).drop("parent")
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).withColumn("parent", F.col("site_prior"))
    sections = materialize(sections.select(F.col("site").alias("in_site"), F.col("section").alias("in_section"), "site_prior", chance.alias("section_prior")), "quality-priors")
    joined = rated.join(sections, F.col("site").eqNullSafe(F.col("in_site")) & F.col("section").eqNullSafe(F.col("in_section")))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("section_prior")) - _log_odds(F.lit(float(whole)))
    scored = joined.withColumn("score", 1 / (1 + F.exp(-odds)))
    return scored.select("doc_id", "evidence", "site_prior", "section_prior", "score", (F.col("score") >= 0.5).alias("keep"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with its source as the site and its language as the section."""
    return rate_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
