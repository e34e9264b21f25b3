"""Conversation tries against brute force, on small made-up conversations."""

import hashlib
import random
import re
import zlib

import pytest

from shopworks.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string, `a.b` int"


def made_up_turns(n=160, seed=5):
    """Short invented turns, so that beginnings, whole conversations and ends often coincide."""
    rng, rows = random.Random(seed), []
    for c in range(n):
        for turn in range(rng.choice([0, 1, 2, 3, 4, 6])):
            role = rng.choice(["user", "user", None]) if turn % 2 == 0 else "assistant"
            rows.append((c, turn if turn else rng.choice([0, None]), role, rng.choice(["hi there", "yes \t no ok", "", None]), "x", 1))
    return [*rows, rows[0], (3, 2, "user", "tie b", "x", 1), (3, 2, "user", "tie a", "x", 1), (n + 7, 0, "user", "w " * 50_000, "x", 1), (None, 0, "user", "no id", "x", 1)]


def brute_conversations(rows):
    found = {}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            found.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [x[2:] for x in sorted(turns)] for c, turns in found.items()}


def brute_heads(conversations):
    out = {}
    for c, own in conversations.items():
        h = zlib.crc32(str(c).encode()) % 4
        out[c] = conversations.get(c - c % 20, [])[:h] + own[h:]
    return out


def brute_nodes(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    kids = {p: [] for p in members}
    for p in members:
        if p:
            kids[p[:-1]].append(p)

    def below(p):
        own = (len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        parts = [below(k) for k in kids[p]]
        return (sum(x[0] for x in parts) or 1, own + sum(x[1] for x in parts))

    rows = []
    for p, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(p))
        parent = min(members[p[:-1]]) if p else None
        rows.append((min(inside), len(p), parent, len(inside), len(kids[p]), *below(p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(made_up_turns(), SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("rows_per_block", [1, 7, 1 << 16])
def test_nodes_equal_brute_force(spark, turns, rows_per_block, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_ROWS", rows_per_block)
    conversations = brute_conversations(made_up_turns())
    found = prefix_trie.prefix_nodes(prefix_trie.ordered_turns(turns)).collect()
    assert sorted(map(tuple, found), key=str) == brute_nodes(conversations)


def test_shared_heads_equal_brute_force(turns):
    conversations = prefix_trie.with_shared_heads(prefix_trie.ordered_turns(turns))
    found = prefix_trie.prefix_nodes(conversations).collect()
    assert sorted(map(tuple, found), key=str) == brute_nodes(brute_heads(brute_conversations(made_up_turns())))


def test_copies_of_one_conversation(spark):
    rows = [(c, t, "user", "same words", "x", 1) for c in range(300) for t in range(3)]
    found = prefix_trie.prefix_nodes(prefix_trie.ordered_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted(map(tuple, found), key=str) == brute_nodes(brute_conversations(rows))


def test_nothing(turns):
    assert prefix_trie.prefix_nodes(prefix_trie.ordered_turns(turns.limit(0))).count() == 0
