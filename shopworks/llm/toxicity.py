"""Toxicity by a factorization machine over hashed terms.

A linear model adds up the weights of words.  The factorization machine also learns a short vector per
term, and the product of two terms' vectors scores their meeting in one text, such as an insult beside a
group's name.  All terms of the labelled texts are learnt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.llm.tables import in_small_batches, read_table
from shopworks.llm.tokens import drop_encoders

#: Labelled texts that the model is fitted on at most, taken in order of a hash of their id.
MOST_EXAMPLES = 16_000
BUCKETS, FACTORS = 1 << 20, 4
#: Texts that a step learns from, passes over all of them, length of a step, first size of the factors.
BATCH, ROUNDS, RATE, SPREAD = 256, 4, 0.3, 0.01
#: Standard errors by which a term's summed slope must differ from 0 before the term counts.
CHANCE = 3.0
#: From this score on a text counts as toxic.
THRESHOLD = 0.3
#: Rows whose hashed id leaves this remainder are never learnt from.
FOLDS, HELD_OUT = 4, 2
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~"


def is_held_out(doc_id="doc_id"):
    """Whether a document belongs to the rows kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def term_bucket(word: str) -> int:
    """Bucket of a word without the punctuation around it."""
    import xxhash

    return xxhash.xxh32_intdigest(word.strip(EDGES)) % BUCKETS


class _Buckets(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = bucket = term_bucket(word)
        return bucket


def text_buckets(text: str | None, known: dict) -> list[int]:
    """Distinct buckets of a text's words, sorted."""
    return sorted(set(map(known.__getitem__, set((text or "").lower().split()))))


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (a row per term) over the terms of each text; ``ends`` starts with 0."""
    sums = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, 0, dtype=float)])
    return sums[ends[1:]] - sums[ends[:-1]]


class FactorizationMachine:
    """Terms, weights and factors; ``score`` gives the chance that a text is toxic."""

    def __init__(self, buckets: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray):
        self.buckets, self.bias, self.weights, self.factors = buckets, bias, weights, factors

    @staticmethod
    def _chance(terms: np.ndarray, ends: np.ndarray, bias: float, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance and summed factors of texts given as rows of ``values`` (a term's weight, then its factors)."""
        own = values[terms]
        sums = _per_text(np.column_stack([own, (own[:, 1:] ** 2).sum(1)]), ends)
        pairs = 0.5 * ((sums[:, 1:-1] ** 2).sum(1) - sums[:, -1])
        return 1 / (1 + np.exp(-np.clip(bias + sums[:, 0] + pairs, -30, 30))), sums[:, 1:-1]

    @classmethod
    def fit(cls, texts: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
        """Fit on texts given as their distinct buckets; without both labels the score is their share.

        Every bucket that occurs gets a weight and factors: a term that tells nothing by itself may do so
        beside another one.
        """
        toxic = int(labels.sum())
        bias = float(np.log((toxic + 1e-3) / (len(labels) - toxic + 1)))
        if not 0 < toxic < len(labels):
            return cls(np.empty(0, np.int64), bias, np.zeros(0), np.zeros((0, FACTORS)))
        known = np.unique(np.concatenate(texts))
        random = np.random.default_rng(1)
        values = np.column_stack([np.zeros(len(known)), random.normal(0, SPREAD, (len(known), FACTORS))])
        first, slopes_so_far, squares, bias_squares = values.copy(), np.zeros_like(values), np.full_like(values, 1e-12), 1e-8
        order, batches = random.permutation(len(texts)), []
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            own, terms = np.unique(np.searchsorted(known, np.concatenate([texts[i] for i in rows])), return_inverse=True)
            batches.append((own, terms.astype(np.int32), np.cumsum([0, *(len(texts[i]) for i in rows)]), labels[rows]))
        for _ in range(ROUNDS):
            for i in random.permutation(len(batches)):  # dual averaging on the terms of the batch
                own, terms, ends, wanted = batches[i]
                now = values[own]
                chance, sums = cls._chance(terms, ends, bias, now)
                error = (chance - wanted) / len(wanted)
                slopes = np.repeat(np.column_stack([error, error[:, None] * sums]), np.diff(ends), 0)
                slope = np.column_stack([np.bincount(terms, column, len(own)) for column in slopes.T])
                slope[:, 1:] -= now[:, 1:] * slope[:, :1]
                slopes_so_far[own] += slope
                squares[own] += slope**2
                clear = slopes_so_far[own] / np.sqrt(squares[own])  # in standard errors
                values[own] = first[own] - RATE * np.sign(clear) * np.maximum(np.abs(clear) - CHANCE, 0)
                bias_squares += error.sum() ** 2
                bias -= RATE * error.sum() / np.sqrt(bias_squares)
        return cls(known, float(bias), values[:, 0].copy(), values[:, 1:].copy())

    def score(self, texts: list[str | None], known: dict) -> np.ndarray:
        """Scores of whole texts; ``known`` is a cache of words kept between calls."""
        found = [np.array(text_buckets(text, known), np.int64) for text in texts]
        ends, terms = np.cumsum([0, *map(len, found)]), np.concatenate([*found, np.empty(0, np.int64)])
        values = np.vstack([np.column_stack([self.weights, self.factors]), np.zeros(1 + FACTORS)])  # last: never learnt
        at = np.searchsorted(self.buckets, terms)
        learnt = np.append(self.buckets, -1)[at] == terms
        return self._chance(np.where(learnt, at, len(self.buckets)), ends, self.bias, values)[0]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit the model on labelled documents outside the held-out rows (``MOST_EXAMPLES`` at most).

    A document with several labels counts as toxic if one says so; NULL labels and ids are left out.
    """

    def buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drop_encoders()
        known = _Buckets()
        for frame in frames:
            words = [np.array(text_buckets(text, known), "<i8").tobytes() for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"], "words": words})

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "toxic": [], "words": []}), *frames]).sort_values(["doc_id", "words"])
        model = FactorizationMachine.fit([np.frombuffer(x, "<i8") for x in rows["words"]], rows["toxic"].to_numpy(float))
        yield pd.DataFrame({"bias": [model.bias], **{k: [getattr(model, k).tobytes()] for k in ("buckets", "weights", "factors")}})

    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~is_held_out())
    examples = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES)
    texts = in_small_batches(docs).select("doc_id", "text").join(F.broadcast(examples), "doc_id")  # at most MOST_EXAMPLES rows
    found = texts.mapInPandas(buckets, "doc_id long, toxic int, words binary").repartition(1).mapInPandas(fit, "bias double, buckets binary, weights binary, factors binary").first()
    if found is None:
        return FactorizationMachine.fit([], np.zeros(0))
    return FactorizationMachine(np.frombuffer(found["buckets"], "<i8"), found["bias"], np.frombuffer(found["weights"]), np.frombuffer(found["factors"]).reshape(-1, FACTORS))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` as a struct ``row`` beside ``score`` (0 to 1); NULL and empty texts get the score of no words."""
    import pyarrow as pa

    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_encoders()
        known, fitted = _Buckets(), sent.value
        for batch in batches:
            scores = pa.array(fitted.score(batch.column("text").to_pylist(), known), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), scores], ["row", "score"])

    rows = in_small_batches(docs).select(F.struct(*[x for x in docs.columns]).alias("row"), "text")
    schema = rows.select("row").schema.add("score", "double")
    return rows.mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` that score below ``threshold``."""
    return score_toxicity(docs, fit_toxicity(docs, labels)).where(F.col("score") < threshold).select("row.*")


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Score and decision for every document, and whether it was kept out of the training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, root, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), model).select("row.doc_id", "score")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
