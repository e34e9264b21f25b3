"""Centroid clustering of whole-number vectors with exact distances.

The inner product of every vector with every centroid is kept with the vector.  After a round most
components of most centroids are what they were, so the products are brought up to date from the changed
components alone; the nearest centroid then follows from the products and the lengths.  All sums are whole
numbers, so results do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.llm.tables import read_table
from shopworks.llm.vector_search import SCALE, whole_numbers
from shopworks.session import materialize

CLUSTERS, ROUNDS, WIDTH = 16, 3, 64
#: Vectors per stored block.
BLOCK_ROWS = 8192
#: With components up to this size, any squared distance of two vectors of ``WIDTH`` fits a long.
LARGEST = 1 << 27
STATE = "ids binary, vectors binary, products binary, cluster binary, counts array<long>, sums array<long>, inertia array<long>"


def _assign(vectors: np.ndarray, products: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (ties: the first) and its squared distance."""
    apart = lengths - 2 * products  # without the vector's own length, which is the same for all centroids
    cluster = apart.argmin(1)
    return cluster, apart[np.arange(len(cluster)), cluster] + (vectors**2).sum(1)


def _state(ids: bytes, vectors: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> tuple:
    """A stored block: its vectors with their products and clusters, and its share of the clusters' sums."""
    cluster, distance = _assign(vectors, products, (centroids**2).sum(1))
    k = len(centroids)
    sums, inertia = np.zeros((k, vectors.shape[1]), np.int64), np.zeros(k, np.int64)
    np.add.at(inertia, cluster, distance)
    for i in range(k):
        sums[i] = vectors[cluster == i].sum(0)
    placed = np.column_stack([cluster, distance]).astype("<i8").tobytes()
    return ids, vectors.tobytes(), products.tobytes(), placed, np.bincount(cluster, minlength=k), sums.ravel(), inertia


def _totals(state: DataFrame, name: str) -> list[int]:
    """Sum of an array column over all blocks, place by place; as long as the table of centroids."""
    places = state.select(F.posexplode(name)).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    return [int(x["total"]) for x in places.orderBy("pos").collect()]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, seed: int = 1) -> DataFrame:
    """Cluster ``vector`` (whole numbers as doubles) of each ``vec_id`` around ``clusters`` centroids.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``.  Each round assigns
    every vector to the nearest centroid (ties: the smaller number) and moves centroids to the mean of their
    vectors, rounded down; one without vectors stays.  Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``.  Rows without an id, with another width than ``width`` or with components beyond
    ``LARGEST`` take no part; repeated rows count each time; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    fits = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    kept = vectors.where((F.size("vector") == width) & fits & F.col("vec_id").isNotNull()).select("vec_id", "vector")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(digest, "vector").limit(clusters).collect()  # as many rows as clusters
    if not first:
        schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], schema)
    centroids = np.array([x["vector"] for x in first]).astype(np.int64)
    columns = [x.split()[0] for x in STATE.split(", ")]

    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK_ROWS):
                part = frame[at : at + BLOCK_ROWS]
                own = np.stack(part["vector"].to_numpy()).astype(np.int64)
                yield pd.DataFrame([_state(part["vec_id"].to_numpy("<i8").tobytes(), own, own @ centroids.T, centroids)], columns=columns)

    def update(old: np.ndarray, new: np.ndarray):
        change = new - old

        def step(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = []
                for row in frame.itertuples():
                    own = np.frombuffer(row.vectors, np.int64).reshape(-1, width)
                    products = np.frombuffer(row.products, np.int64).reshape(-1, len(new)).copy()
                    for i in range(len(new)):
                        moved = np.flatnonzero(change[i])
                        products[:, i] += own[:, moved] @ change[i, moved]
                    rows.append(_state(row.ids, own, products, new))
                yield pd.DataFrame(rows, columns=columns)

        return step

    state = materialize(kept.mapInPandas(start, STATE), "clusters")
    for _ in range(rounds):
        counts, sums = _totals(state, "counts"), _totals(state, "sums")
        moved = centroids.copy()
        for i, count in enumerate(counts):
            if count:
                moved[i] = [x // count for x in sums[i * width : (i + 1) * width]]
        state = materialize(state.select("ids", "vectors", "products").mapInPandas(update(centroids, moved), STATE), "clusters")
        centroids = moved

    inertia = _totals(state, "inertia")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ids, placed in zip(frame["ids"], frame["cluster"]):
                cluster, distance = np.frombuffer(placed, "<i8").reshape(-1, 2).T
                yield pd.DataFrame({"vec_id": np.frombuffer(ids, "<i8"), "cluster": cluster, "distance": distance})

    found = state.select("ids", "cluster").mapInPandas(unpack, "vec_id long, cluster int, distance long")
    own = F.col("cluster")
    return found.select(
        "*",
        F.array(*map(F.lit, inertia))[own].cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"),
        F.array(*map(F.lit, digests))[own].alias("centroid_sha256"),
    )


def cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding"), SCALE).alias("vector"))
    return cluster_vectors(vectors)
