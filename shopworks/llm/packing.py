"""Packing token sequences: dominance reduction, then best fit or, where that is better, fullest fit.

Lengths are whole numbers up to the capacity, so however many documents there are, the packing problem
is a table of at most ``capacity`` lengths with their counts.  That small table is solved first; then
every document looks up its place by its number among the documents of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopworks.llm.tables import in_small_batches, read_table
from shopworks.llm.tokens import text_encoder, tokenizer_path
from shopworks.session import materialize

CAPACITY = 4096
#: Closes each document.
END_ID = 1
PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long, part int, place long"


def dominant_sets(counts: Counter, capacity: int) -> list[tuple[list[int], int]]:
    """Fix sets of lengths that some best packing contains, and take them out of ``counts``.

    A set may be fixed if it is no worse than any other set with the same first length: whatever another one
    holds beside it could be exchanged, part by part, for something at least as long.  Every length is tried,
    from the longest on; those without such a set stay.  Returns (lengths, number of sequences) pairs.
    """
    fixed = []
    lengths = sorted(x for x in counts if counts[x] > 0)
    for length in reversed(lengths.copy()):
        while counts[length] > 0 and (partners := _dominant_partners(length, lengths, counts, capacity)) is not None:
            members = Counter([length, *partners])
            times = min(counts[x] // n for x, n in members.items())
            fixed.append((list(members.elements()), times))
            for x, n in members.items():
                counts[x] -= times * n
                if not counts[x]:
                    lengths.pop(bisect_left(lengths, x))
    return fixed


def _dominant_partners(length: int, lengths: list[int], counts: Counter, capacity: int) -> list[int] | None:
    """What to put beside ``length`` so that no other company could be better; None if that is not proven."""
    room = capacity - length
    available = {**counts, length: counts[length] - 1}
    if not available[length]:
        lengths = [x for x in lengths if x != length]
    if room and lengths[bisect_left(lengths, room) :][:1] == [room]:
        return [room]  # fills the rest exactly
    fitting = lengths[: bisect_left(lengths, room + 1)]
    if not fitting:
        return []
    few = [x for x in fitting[:3] for _ in range(min(available[x], 3))][:3]
    if len(few) == 3 and sum(few) <= room:
        return None  # three may fit; too many companies to compare
    # Of the pairs that fit: the longest sum, and the longest that the shorter one can be.
    pair, shorter, low, high = 0, 0, 0, len(fitting) - 1
    while low <= high:
        if fitting[low] + fitting[high] > room or (low == high and available[fitting[low]] < 2):
            high -= 1
        else:
            pair, shorter = max(pair, fitting[low] + fitting[high]), max(shorter, fitting[low])
            low += 1
    single = fitting[-1]
    if single >= pair:
        return [single]
    beside = fitting[: bisect_left(fitting, room - single + 1)]
    if beside and beside[-1] == single and available[single] < 2:
        beside.pop()
    return [single, beside[-1]] if beside and beside[-1] >= shorter else None


def best_fit(counts: Counter, capacity: int) -> list[tuple[list[int], int]]:
    """Best-fit decreasing over lengths with counts; sequences that are filled alike are handled together."""
    groups: list[tuple[list[int], int]] = []
    open_rooms: list[int] = []  # sorted, of groups that still have room
    by_room: dict[int, list[int]] = defaultdict(list)

    def add(members: list[int], times: int) -> None:
        if times:
            room = capacity - sum(members)
            if not by_room[room]:
                insort(open_rooms, room)
            by_room[room].append(len(groups))
            groups.append((members, times))

    def take(room: int) -> tuple[list[int], int]:
        found = groups[i := by_room[room].pop()]
        groups[i] = ([], 0)
        if not by_room[room]:
            open_rooms.pop(bisect_left(open_rooms, room))
        return found

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left > 0:
            at = bisect_left(open_rooms, length)
            members, times = take(open_rooms[at]) if at < len(open_rooms) else ([], -(-left // (capacity // length)))
            each = min((capacity - sum(members)) // length, left)
            filled = min(times, left // each)
            add(members + [length] * each, filled)
            add(members, times - filled) if members else None
            left -= filled * each
    return [x for x in groups if x[1]]


def fullest_fit(counts: Counter, capacity: int) -> list[tuple[list[int], int]]:
    """Sequences one after the other, each with the longest document left and what fills the rest best."""
    counts, lengths, groups = Counter(counts), sorted(counts), []
    while lengths:
        longest = lengths[-1]
        room, sums, steps = capacity - longest, 1, []  # bit i of ``sums``: i ids can be filled
        for i in range(bisect_left(lengths, room + 1) - 1, -1, -1):
            length, many = lengths[i], 1
            left = min(counts[length] - (length == longest), room // length)
            while left > 0 and not sums >> room & 1:
                many = min(many, left)
                steps.append((length, many, sums))
                sums |= (sums << many * length) & ((2 << room) - 1)
                left, many = left - many, 2 * many
            if sums >> room & 1:
                break
        filled, members = sums.bit_length() - 1, Counter([longest])
        for length, many, before in reversed(steps):
            if not before >> filled & 1:
                members[length] += many
                filled -= many * length
        times = min(counts[x] // n for x, n in members.items())
        groups.append((list(members.elements()), times))
        for x, n in members.items():
            counts[x] -= times * n
            if not counts[x]:
                lengths.pop(bisect_left(lengths, x))
    return groups


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the documents of each length go.

    One row for each run of documents of one length: from number ``first`` on, ``each`` go into every
    sequence from ``sequence`` on, starting at ``offset``.  The table's size depends on the capacity only.
    """
    left = Counter({k: v for k, v in counts.items() if v > 0})
    fixed = dominant_sets(left, capacity)
    groups, least = best_fit(+left, capacity), -(-sum(k * v for k, v in left.items()) // capacity)
    if sum(times for _, times in groups) > least:
        groups = min(groups, fullest_fit(+left, capacity), key=lambda x: sum(times for _, times in x))
    groups = fixed + groups
    used, sequence, rows = Counter(), 0, []
    for members, times in groups:
        offset = 0
        for length, each in Counter(members).items():
            rows.append((length, used[length], each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode each text, append ``end_id`` and cut it into pieces of at most ``capacity`` ids."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for frame in frames:
            rows = []
            for doc_id, ids in zip(frame["doc_id"], text_encoder(tokenizer).encode(frame["text"].tolist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    # Text ids keep all digits of a 64-bit number where pandas would turn a column with NULLs to floats.
    return in_small_batches(docs).select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, PIECES)


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` ids as the plan finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there).  NULL and empty texts take one id,
    the end mark; repeated rows and rows without ``doc_id`` are packed like others; an empty table gives
    an empty result.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end_id), "pack-pieces")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("rows"))
    parts = materialize(parts.withColumn("before", F.sum("rows").over(earlier) - F.col("rows")), "pack-parts")
    counts = parts.groupBy("length").agg(F.sum("rows").alias("rows")).collect()  # at most `capacity` rows
    plan = plan_sequences({x["length"]: x["rows"] for x in counts}, capacity)
    keys = plan["length"].to_numpy(np.int64) << 48 | plan["first"].to_numpy(np.int64)
    first, each, sequence, offset = (plan[x].to_numpy(np.int64) for x in ("first", "each", "sequence", "offset"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, number = frame["length"].to_numpy(np.int64), frame.pop("number").to_numpy(np.int64)
            run = np.searchsorted(keys, length << 48 | number, side="right") - 1
            turn = number - first[run]
            frame["sequence_id"] = sequence[run] + turn // each[run]
            frame["offset"] = offset[run] + turn % each[run] * length
            yield frame

    numbered = pieces.join(parts.select("length", "part", "before"), ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("number")
    )
    schema = "doc_id string, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInPandas(place, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    return pack_sequences(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
