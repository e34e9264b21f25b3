"""Exact search for the largest inner products.

Vectors are processed by descending length.  All are turned by the same rotation (from a singular value
decomposition), which gathers most of each product in the first coordinates: their partial sum plus the
product of the remaining lengths bounds the whole product (Cauchy-Schwarz), and pairs whose bound is
below a query's k-th best score so far are never computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopworks.llm.tables import read_table
from shopworks.session import materialize

TOP, SCALE, QUERY_STEP = 20, 64, 20
#: Vectors per block, queries per block, and vectors scored at a time.
VECTOR_BLOCK, QUERY_BLOCK, CHUNK = 8192, 2048, 1024
#: Vectors that the rotation is fitted on, about; any rotation gives the same results.
ROTATION_SAMPLE = 4096
BLOCK = "block long, longest double, ids binary, vectors binary"


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; NULL if a component is NULL or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _packed(matrix: np.ndarray) -> bytes:
    """The whole numbers of a matrix in the fewest bytes that hold them all."""
    most = np.abs(matrix).max(initial=0)
    kind = next((k for k in ("i1", "<i2", "<i4") if most <= np.iinfo(k).max), "<f8")
    return matrix.astype(kind).tobytes()


def _unpacked(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (as doubles) of a block."""
    ids = np.frombuffer(ids, "<i8")
    kind = {1: "i1", 2: "<i2", 4: "<i4", 8: "<f8"}[len(vectors) // (len(ids) * width)]
    return ids, np.frombuffer(vectors, kind).reshape(-1, width).astype(np.float64)


def _blocks(vectors: DataFrame, rows: int, width: int) -> DataFrame:
    """Packed blocks of at most ``rows`` vectors, each in descending order of length."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), rows):
                part = frame[at : at + rows]
                matrix = np.zeros((len(part), width))
                for i, v in enumerate(part["vector"]):
                    matrix[i, : len(v)] = v
                longest = float(part["length"].max())
                yield pd.DataFrame({"block": [0], "longest": [longest], "ids": [part["vec_id"].to_numpy("<i8").tobytes()], "vectors": [_packed(matrix)]})

    ordered = vectors.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    return ordered.mapInPandas(pack, BLOCK).withColumn("block", F.monotonically_increasing_id())


def _scan(q_ids, queries, floors, v_ids, vectors, turn, top):
    """Best ``top`` of one block for each query, as (query, vector, score) arrays."""
    head = max(1, queries.shape[1] // 4)
    turned_q, turned_v = queries @ turn, vectors @ turn
    rest_q, rest_v = (np.sqrt((x[:, head:] ** 2).sum(1)) for x in (turned_q, turned_v))
    length_q, length_v = (np.sqrt((x**2).sum(1)) for x in (queries, vectors))
    floors = floors.copy()
    found = [np.empty((0, 3))]
    best = np.full((len(queries), top), -np.inf)
    for at in range(0, len(vectors), CHUNK):
        part = slice(at, at + CHUNK)
        active = np.flatnonzero(length_q * length_v[part].max() * (1 + 1e-9) + 1e-6 >= floors)
        if not len(active):
            break  # all later vectors are shorter
        bound = turned_q[active, :head] @ turned_v[part, :head].T + np.outer(rest_q[active], rest_v[part])
        bound += 1e-9 * np.abs(bound) + 1e-6  # rounding must not lower a bound, be it negative
        q, v = np.nonzero((bound >= floors[active, None]) & (q_ids[active, None] != v_ids[None, part]))
        q, v = active[q], v + at
        score = np.concatenate([np.einsum("ij,ij->i", queries[q[i : i + 65536]], vectors[v[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.empty(0)])
        keep = score >= floors[q]
        q, v, score = q[keep], v[keep], score[keep]
        found.append(np.column_stack([q, v, score]))
        order = np.lexsort((-score, q))
        q, score = q[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        few = place < top
        new = np.full((len(queries), top), -np.inf)
        new[q[few], place[few]] = score[few]
        best = -np.sort(-np.concatenate([best, new], 1), 1)[:, :top]
        floors = np.maximum(floors, best[:, -1])
    q, v, score = np.concatenate(found).T
    q, v = q.astype(np.int64), v.astype(np.int64)
    keep = score >= floors[q]
    q, v, score = q[keep], v[keep], score[keep]
    order = np.lexsort((v_ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    few = np.arange(len(q)) - np.searchsorted(q, q) < top
    return q_ids[q[few]], v_ids[v[few]], score[few], floors


def top_products(queries: DataFrame, vectors: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each query, without the query's own id.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers as doubles).  Returns ``query_id``,
    ``rank`` (from 1; equal scores by ``vec_id``), ``vec_id`` and ``score``.  Rows whose id or vector is
    NULL take no part; of queries with the same id one is used; repeated candidates each take a rank;
    short vectors count as filled up with zeros; without candidates a query has no rows.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector", length.alias("length"))
    queries = queries.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")).select("vec_id", "vector", length.alias("length"))
    width, number = vectors.agg(F.max(F.size("vector")), F.count("*")).first()
    width = max(width or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    # Chosen by hash, not as the first of an order, for which every partition would send as many rows to the driver.
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, number // ROTATION_SAMPLE))) == 0
    sample = vectors.where(chosen).select("vector").limit(2 * ROTATION_SAMPLE).collect()
    matrix = np.zeros((len(sample), width))
    for i, row in enumerate(sample):
        matrix[i, : len(row[0])] = row[0]
    turn = np.linalg.svd(matrix.T @ matrix)[0]

    packed = materialize(_blocks(vectors, VECTOR_BLOCK, width), "search-vectors")
    lead = packed.select("longest", "block").orderBy(F.desc("longest"), "block").first()  # the block of the longest vectors
    if not lead:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    lead_ids, lead_vectors = _unpacked(*packed.where(F.col("block") == lead["block"]).select("ids", "vectors").first(), width)

    def first_floors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            floors, needed = [], []
            for ids, vectors_ in zip(frame["ids"], frame["vectors"]):
                ids, own = _unpacked(ids, vectors_, width)
                floor = _scan(ids, own, np.full(len(ids), -np.inf), lead_ids, lead_vectors, turn, top)[3]
                own_length = np.sqrt((own**2).sum(1))
                # No vector shorter than this can reach the floor of any query in the block.
                least = np.divide(floor, own_length, out=np.where(floor > 0, np.inf, -np.inf), where=own_length > 0)
                floors.append(floor.tobytes())
                needed.append(float(least.min()))
            yield frame.assign(floors=floors, needed=needed)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                (q_ids, own), (v_ids, others) = _unpacked(row.q_ids, row.q_vectors, width), _unpacked(row.ids, row.vectors, width)
                query, vector, score, _ = _scan(q_ids, own, np.frombuffer(row.floors), v_ids, others, turn, top)
                yield pd.DataFrame({"query_id": query, "vec_id": vector, "score": score.astype(np.int64)})

    asked = materialize(_blocks(queries, QUERY_BLOCK, width).mapInPandas(first_floors, f"{BLOCK}, floors binary, needed double"), "search-queries")
    # A query block meets only the vector blocks whose longest vector can matter; neither is shipped to the others.
    blocks = packed.agg(F.collect_list(F.struct("longest", "block"))).scalar()  # two numbers per VECTOR_BLOCK vectors
    pairs = asked.select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), "floors", "needed", F.inline(blocks).alias("reach", "block"))
    pairs = pairs.where(F.col("reach") * (1 + 1e-9) + 1e-6 >= F.col("needed")).join(packed, "block")
    best = pairs.select("q_ids", "q_vectors", "floors", "ids", "vectors").mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """Nearest embeddings by inner product for every twentieth one."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_products(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
