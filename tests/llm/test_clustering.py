"""Clusters of small made-up vectors against brute force in plain Python."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from shopworks.llm.clustering import cluster_vectors
from shopworks.llm.vector_search import whole_numbers

SCHEMA = "vec_id long, embedding array<float>, cluster string, `a.b` int"


def made_up_vectors(n=300, width=8, seed=2):
    rng = random.Random(seed)
    rows = [(i, [round(rng.gauss(i % 5, 1), 2) for _ in range(width)], "x", 1) for i in range(n)]
    odd = [None, [], [1.0] * (width - 1), [1.0] * (width - 1) + [None], [float("nan")] + [1.0] * (width - 1), [float("inf")] * width, [1e30] * width]
    return [*rows, *[(n + i, v, "x", 1) for i, v in enumerate(odd)], rows[4], (n + 50, rows[4][1], "x", 1), (None, rows[3][1], "x", 1)]


def brute_clusters(rows, width=8, clusters=16, rounds=3):
    import numpy as np

    kept = []
    for i, v, *_ in rows:
        if i is not None and v and len(v) == width and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v):
            kept.append((i, [math.floor(64 * float(np.float32(x))) for x in v]))
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [min((d, k) for k, d in enumerate(x)) for x in apart]

    for _ in range(rounds):
        placed = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, placed) if c == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[k]
    placed = assign()
    inertia = [sum(d for d, c in placed if c == k) for k in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia), digest[k]) for (i, _), (d, k) in zip(kept, placed))


def test_clusters_equal_brute_force(spark):
    for rows in (made_up_vectors(), made_up_vectors(5), [(i, [0.5] * 8, "x", 1) for i in range(40)]):
        table = spark.createDataFrame(rows, SCHEMA).repartition(4)
        found = cluster_vectors(table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")), width=8)
        assert sorted(map(tuple, found.collect())) == brute_clusters(rows)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, vector array<double>")
    assert cluster_vectors(table).count() == 0
