"""Prefix trie of conversations: which beginnings are shared, and what sharing them saves.

Conversations are put in order of their turns, so those that begin alike stand side by side and the number
of leading turns that two neighbours share (their LCP) is an edge between them.  A block of neighbours is
turned into a forest by union-find over these edges, deepest first: each merge of two components makes the
node where they branch.  Nodes inside a block are final.  Those on the path of its first or last
conversation may go on in the next block; they are contracted to one row of sums per block, which a
grouping by path merges across the boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopworks.llm.tables import in_small_batches, read_table
from shopworks.session import materialize

#: Conversations and bytes of turn digests per block.
BLOCK_ROWS, BLOCK_BYTES = 1 << 16, 1 << 24
#: Bytes of a turn's digest.
TURN = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
#: Conversations are rebuilt from the first turns of every so-manieth one, at most so many less one.
HEAD_STEP, HEAD_TURNS = 20, 4

NODES = (
    "block long, path binary, parent_path binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,"
    " n_leaves long, edge_words long, words_before long, ends_sha256 string, ends binary,"
    " first_path array<binary>, first_words array<long>, last_path array<binary>"
)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Each ``conv_id`` with its ``turns`` in order: an array of ``digest`` (of role and text) and ``words``.

    Turns go by ``turn``, NULL first, then by role and text; a NULL role or text counts as empty.  Repeated
    rows are turns of their own.  Rows without ``conv_id`` take no part.
    """
    role, text = (F.coalesce(F.col(x), F.lit("")) for x in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("place", F.row_number().over(order))
        .select(
            "conv_id",
            "place",
            F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("digest"),
            F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        )
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "words"))).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))
    )


def with_shared_heads(conversations: DataFrame) -> DataFrame:
    """Conversations whose first turns are those of the nearest ``conv_id`` below that ``HEAD_STEP`` divides.

    The number of turns taken over is the CRC-32 of the decimal ``conv_id`` modulo ``HEAD_TURNS``.
    """
    heads = conversations.where(F.col("conv_id") % HEAD_STEP == 0).select(
        F.col("conv_id").alias("head_id"), F.slice("turns", 1, HEAD_TURNS - 1).alias("head")
    )
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % HEAD_TURNS).cast("int")
    own = F.slice("turns", taken + 1, F.greatest(F.size("turns"), F.lit(1)))
    joined = conversations.join(heads, F.col("conv_id") - F.col("conv_id") % HEAD_STEP == F.col("head_id"), "left")
    return joined.select("conv_id", F.concat(F.coalesce(F.slice("head", 1, taken), F.slice("turns", 1, 0)), own).alias("turns"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of leading turns that two rows of digests have in common."""
    at, stop = 0, min(len(a), len(b))
    while at < stop and a[at : at + TURN] == b[at : at + TURN]:
        at += TURN
    return at // TURN


def branching_forest(lengths: list[int], shared: list[int], smallest: list[int]):
    """Nodes of the trie of different sequences in order, by union-find over neighbours, deepest edge first.

    ``shared[i]`` is the number of turns that sequence i has in common with the one before.  Returns arrays
    ``depth``, ``first`` and ``last`` (sequences below the node), ``parent`` (-1 for the top), ``children`` and
    the smallest id below it.  Nodes with one child in which no sequence ends are left out.
    """
    n = len(lengths)
    depth, first, last, parent, children = list(lengths), list(range(n)), list(range(n)), [-1] * n, [0] * n
    smallest, component, top = list(smallest), list(range(n)), list(range(n))

    def find(i: int) -> int:
        while component[i] != i:
            component[i] = component[component[i]]
            i = component[i]
        return i

    for i in sorted(range(1, n), key=lambda i: -shared[i]):  # equal depths stay in order
        left, right = find(i - 1), find(i)
        a, b = top[left], top[right]
        if depth[a] == shared[i]:
            node = a
        else:
            node = len(depth)
            for values, value in ((depth, shared[i]), (first, first[a]), (last, last[a]), (parent, -1), (children, 1), (smallest, smallest[a])):
                values.append(value)
            parent[a] = node
        parent[b] = node
        last[node] = last[b]
        children[node] += 1
        smallest[node] = min(smallest[node], smallest[b])
        component[right] = left
        top[left] = node
    return tuple(np.array(x, np.int64) for x in (depth, first, last, parent, children, smallest))


def _paths(key: bytes) -> list[bytes]:
    """What names the node at each depth of a sequence: a digest of all turns up to there."""
    out = [b""]
    for at in range(0, len(key), TURN):
        out.append(hashlib.md5(out[-1] + key[at : at + TURN]).digest())
    return out


def _block_nodes(block: int, ids: list[int], keys: list[bytes], words: list[list[int]]):
    """All nodes of one block of conversations in order (see ``NODES``)."""
    import pyarrow as pa

    starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]  # equal conversations share a sequence
    stops = [*starts[1:], len(keys)]
    keys, words = [keys[i] for i in starts], [words[i] for i in starts]
    lengths = [len(k) // TURN for k in keys]
    shared = [0, *(shared_turns(a, b) for a, b in zip(keys, keys[1:]))]
    depth, first, last, parent, children, smallest = branching_forest(lengths, shared, [min(ids[a:z]) for a, z in zip(starts, stops)])

    size, lcp, copies = np.array(lengths), np.array(shared), np.array(stops) - np.array(starts)
    at = np.concatenate([[0], np.cumsum(size + 1)])  # where the running word counts of each sequence begin
    total = np.concatenate([np.concatenate([[0], np.cumsum(np.array(w, np.int64))]) for w in words]).astype(np.int64)
    joint = total[at[:-1] + lcp]  # words that a sequence shares with the one before
    convs, edges, leaves = (
        np.concatenate([[0], np.cumsum(x)]) for x in (copies, joint + (copies - 1) * total[at[:-1] + size], np.append(lcp[1:], -1) < size)
    )

    # One row for each depth between a node's parent and itself.
    above = np.where(parent < 0, -1, depth[parent])
    node = np.repeat(np.arange(len(depth)), depth - above)
    here = np.arange(len(node)) - np.repeat(np.cumsum(depth - above) - depth - 1, depth - above)
    own = here == depth[node]
    over = np.where(here > above[node] + 1, node, parent[node])  # holds the parent; -1 for the root
    lo, hi = first[node], last[node] + 1
    open_ = (first == 0) | (last == len(keys) - 1)

    chains = _paths(keys[0]), _paths(keys[-1])
    path = [chains[a != 0][d] if o else None for a, d, o in zip(lo.tolist(), here.tolist(), open_[node].tolist())]
    over_open = (over >= 0) & open_[over]
    parent_path = [chains[a != 0][d - 1] if o else None for a, d, o in zip(first[over].tolist(), here.tolist(), over_open.tolist())]
    digests, ends = [NO_ENDS] * len(node), [None] * len(node)
    for i in np.flatnonzero(own & (size[lo] == here)).tolist():
        text = ",".join(map(str, ids[starts[lo[i]] : stops[lo[i]]])).encode()
        if path[i] is None:
            digests[i] = hashlib.sha256(text).hexdigest()
        else:
            ends[i] = text
    rest = [None] * (len(node) - 1)  # the block's two outer paths stand in its first row
    columns = [
        pa.array(np.full(len(node), block)),
        pa.array(path, pa.binary()),
        pa.array(parent_path, pa.binary()),
        pa.array(here),
        pa.array(smallest[node]),
        pa.array(smallest[over], mask=(over < 0) | over_open),
        pa.array(convs[hi] - convs[lo]),
        pa.array(np.where(own, children[node], 1)),
        pa.array(leaves[hi] - leaves[lo]),
        pa.array(edges[hi] - edges[lo] - joint[lo]),
        pa.array(total[at[lo] + np.maximum(here - 1, 0)]),
        pa.array(digests),
        pa.array(ends, pa.binary()),
        pa.array([chains[0], *rest], pa.list_(pa.binary())),
        pa.array([total[: at[1]].tolist(), *rest], pa.list_(pa.int64())),
        pa.array([chains[1], *rest], pa.list_(pa.binary())),
    ]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in NODES.split(", ")])


def _blocks_to_nodes(batches: Iterator) -> Iterator:
    ids, keys, words, held, block = [], [], [], 0, TaskContext.get().partitionId() << 33
    for batch in batches:
        for conv_id, key, counts in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "key", "words"))):
            ids.append(conv_id)
            keys.append(b"".join(key))
            words.append(counts)
            held += len(keys[-1])
            if len(ids) >= BLOCK_ROWS or held >= BLOCK_BYTES:
                yield _block_nodes(block, ids, keys, words)
                ids, keys, words, held, block = [], [], [], 0, block + 1
    if ids:
        yield _block_nodes(block, ids, keys, words)


def _digest_ends(batches: Iterator) -> Iterator:
    """SHA-256 of the joined pieces of each path, which arrive side by side and in order."""
    import pyarrow as pa

    current, digest = None, None
    for batch in batches:
        done = []
        for path, ends in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist()):
            if digest and path == current:
                digest.update(b",")
            else:
                done += [(current, digest.hexdigest())] if digest else []
                current, digest = path, hashlib.sha256()
            digest.update(ends)
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], ["path", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()], pa.string())], ["path", "ends_sha256"])


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per different beginning of the conversations (see ``ordered_turns``), from the empty one on.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns), ``parent_conv_id`` (of the beginning
    one turn shorter; NULL for the root), ``n_convs`` that begin so, ``n_children`` (different next turns),
    ``n_leaves`` (conversations below that nothing continues, equal ones once), ``saved_tokens`` (words that
    need not be processed again if every beginning below is processed once) and ``ends_sha256`` (of the ids of
    the conversations that are no longer than this, ascending and joined by commas).  Conversations without
    turns end in the root; an empty table gives an empty result.
    """
    keyed = conversations.select("conv_id", F.col("turns.digest").alias("key"), F.col("turns.words").alias("words"))
    in_order = in_small_batches(keyed).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    nodes = materialize(in_order.mapInArrow(_blocks_to_nodes, NODES), "trie-nodes")
    parts = nodes.where("path IS NOT NULL")

    # Two blocks count some things twice: a child that both have, and an end that the next block continues.
    follows = Window.orderBy("block")  # one row per block
    edges = nodes.where("first_path IS NOT NULL").select("first_path", "first_words", F.lag("last_path").over(follows).alias("left_path"))
    edges = edges.where("left_path IS NOT NULL").withColumn("lcp", F.size(F.array_intersect("first_path", "left_path")) - 1)
    edges = edges.select("*", F.posexplode(F.slice("first_path", 1, F.col("lcp") + 1)).alias("depth", "path")).select(
        "path",
        (-(F.col("depth") < F.col("lcp")).cast("long")).alias("n_children"),
        (-(F.col("lcp") == F.size("left_path") - 1).cast("long")).alias("n_leaves"),
        F.col("first_words")[F.col("lcp")].alias("edge_words"),
    )
    sums = [F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "edge_words")]
    merged = parts.unionByName(edges, allowMissingColumns=True).groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_path").alias("parent_path"), F.max("words_before").alias("words_before"), *sums
    )
    merged = materialize(merged, "trie-open-nodes")
    ends = parts.where("ends IS NOT NULL").select("path", "block", "ends").repartition("path").sortWithinPartitions("path", "block")
    ends = ends.mapInArrow(_digest_ends, "path binary, ends_sha256 string")
    above = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above_id"))
    merged = merged.join(ends, "path", "left").join(above, "parent_path", "left").withColumn("parent_conv_id", F.col("above_id"))
    merged = merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))

    # Final nodes below an open one look its smallest id up within their block, so the root is no hot key.
    above = parts.select("block", F.col("path").alias("parent_path")).join(above, "parent_path")
    closed = nodes.where("path IS NULL").join(above, ["block", "parent_path"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id"))
    saved = (F.col("edge_words") - (F.col("n_convs") - 1) * F.col("words_before")).alias("saved_tokens")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved, "ends_sha256"]
    return closed.select(*columns).unionByName(merged.select(*columns))


def prefix_report(spark: SparkSession, root: str) -> DataFrame:
    """Shared beginnings of all conversations, each rebuilt on the first turns of a neighbour."""
    return prefix_nodes(with_shared_heads(ordered_turns(read_table(spark, root, "conversations"))))
