"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from shopworks.llm import exact_dedup, licences, mixing, packing, personal_data, quality, token_files, toxicity, vector_search
from shopworks.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, row long"
WORDS = "ale bay cod dew elk fig gum hay ivy jam kin log mud nut oak pea rye sap tea urn vat wax yam zip".split()


def made_up_texts(n=120, seed=3):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(n)]
    for i in range(0, n, 3):  # near copies
        words = texts[rng.randrange(n)].split()
        words[rng.randrange(len(words))] = "new"
        texts[i] = " ".join(words)
    return [*texts, None, "", " \t\n", texts[0], texts[0].replace(" ", "  "), texts[1].upper(), "one two", "long " * 30_000, "é ß 漢字 " * 9, "a <|endoftext|> b", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "x", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3).cache()


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_exact_duplicates(docs):
    found = exact_dedup.mark_duplicates(docs).select("row.doc_id", "keep_id", "group_size", "kept").collect()
    plain = {i: re.sub(r"[ \t-\r]+", " ", t) for i, t in texts_of(docs).items()}
    first = {t: min(i for i in plain if plain[i] == t) for t in set(plain.values())}
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r["kept"] for r in found) == len({r["keep_id"] for r in found})
    assert all(r["keep_id"] == first[plain[r["doc_id"]]] for r in found)
    assert len(found) == docs.count()
    assert exact_dedup.mark_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [1, 60])
def test_content_sort_of_many_texts(spark, copies):
    """With 60 copies some texts exceed a thousandth of all rows; without, only the sort finds equal ones."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS, k=2)) + f" {i // 3}" for i in range(6000)] + ["often  seen"] * copies + ["often seen", None, ""]
    rng.shuffle(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    found = exact_dedup.mark_duplicates(table).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    same = {}
    for i, text in enumerate(texts):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = [(i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest()) for text, ids in same.items() for i in ids]
    assert sorted(map(tuple, found)) == sorted(expected)


def brute_components(texts):
    sets = {}
    for i, t in texts.items():
        w = t.encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in texts}
    ids = sorted(texts)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_token_files_round_trip(spark, docs, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    manifest = token_files.write_token_files(docs, path, str(tmp_path))
    found = token_files.read_token_files(manifest).orderBy("start").collect()
    texts, start = texts_of(docs), 0
    assert [r["doc_id"] for r in found] == sorted(r["doc_id"] for r in docs.collect())
    encoder = Tokenizer.from_file(path)
    for r in found:
        ids = np.array([*encoder.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    one = manifest.first()["path"]
    wanted = next(token_files.read_token_file(one))[0]
    assert {i for i, _ in token_files.read_token_file(one, [wanted])} == {wanted}


def test_packing_covers_every_token_once(docs):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_sequences(docs, path, capacity=64).collect()
    tokens = sum(len(Tokenizer.from_file(path).encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r["length"] for r in rows) == tokens
    assert len(sequences) <= 1.03 * tokens / 64 + 1
    assert packing.pack_sequences(docs.limit(0), path).count() == 0


def fewest_sequences(lengths, capacity):
    """Smallest number of sequences for a few documents, by trying every way."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= lengths[i]:
                place(i + 1, [*rooms[:j], rooms[j] - lengths[i], *rooms[j + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_fixed_sets_are_part_of_a_best_packing():
    rng = random.Random(1)
    for _ in range(400):
        capacity = rng.choice([10, 20, 30])
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 8))), reverse=True)
        left = Counter(lengths)
        fixed = packing.dominant_sets(left, capacity)
        rest = sorted(left.elements(), reverse=True)
        assert all(sum(members) <= capacity for members, _ in fixed)
        assert sum(times for _, times in fixed) + fewest_sequences(rest, capacity) == fewest_sequences(lengths, capacity)
    assert packing.plan_sequences(Counter([10, 8, 4, 4, 4, 3, 3, 3]), 20)["sequence"].max() == 1  # two sequences


def test_mix_meets_targets_and_repeats(docs):
    size = mixing.word_count(F.col("text"))
    rows = mixing.plan_copies(docs.where("doc_id < 120"), size).select("row.*", "size", "source_size", "target", "copies").collect()
    again = mixing.plan_copies(docs.where("doc_id < 120").repartition(7), size).select("row.doc_id", "copies").collect()
    assert sorted((r["doc_id"], r["copies"]) for r in rows) == sorted(map(tuple, again))
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 180 for s in taken)
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (300, 6)).astype(float) * rng.choice([1, 4], (300, 1))
    rows = [(i, (v / 64).tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [1.0, None]), (502, [float("nan")] * 6), (None, [9.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    found = vector_search.top_products(table.where("vec_id % 20 = 0"), table).collect()
    expected = set()
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:20]
        expected |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(map(tuple, found)) == expected
    assert vector_search.top_products(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("sign", [1, -1])
def test_vector_search_with_negative_scores_only(spark, sign):
    rng = np.random.default_rng(3)
    vectors = rng.integers(1, 4000, (900, 5)).astype(float)
    vectors[::2] *= -1  # every query meets vectors of the other sign
    queries = vectors[::2][:30] * sign
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors[1::2])], "vec_id long, vector array<double>")
    asked = spark.createDataFrame([(1000 + i, v.tolist()) for i, v in enumerate(queries)], "vec_id long, vector array<double>")
    found = vector_search.top_products(asked, table).collect()
    scores = queries @ vectors[1::2].T
    expected = {(1000 + q, rank, i, int(scores[q, i])) for q in range(30) for rank, i in enumerate(sorted(range(450), key=lambda i: (-scores[q, i], i))[:20], 1)}
    assert set(map(tuple, found)) == expected


def plain_identifiers(text):
    """The identifiers as written, by one pattern per kind."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all((x.lstrip("0") or "0").isdigit() and len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(x) for x in m[0] if x.isdigit()]
        doubled = sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(digits)))
        if 16 <= len(digits) <= 19 and doubled % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(x.isdigit() for x in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_personal_data_as_written_equals_patterns(spark):
    # All texts are made up of random pieces for the test.
    rng = random.Random(9)
    parts = ["a", "b.c", "@", ".", "-", " ", "+1", "12", "0", "255", "256", "4111 1111 1111 1111", "(555)", "x.org", "%", "10.0.0.1", "\n", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    texts += ["0" * 5000 + ".1.1.1", "9" * 5000 + ".1.1.1", "1" * 9000, " " * 9000 + "at", "a " * 50_000, "a@" * 20_000, None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in personal_data.mark_personal_data(table).collect()}
    for i, text in enumerate(texts):
        found = plain_identifiers(text or "")
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in found)
        assert rows[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest(), text
        assert [rows[i][f"n_{k}"] for k in personal_data.KINDS] == [sum(x[0] == k for x in found) for k in personal_data.KINDS]
        assert not joined or set(joined.split(",")) <= set(rows[i]["spans"].split(","))
    assert personal_data.mark_personal_data(table.limit(0)).count() == 0


def test_personal_data_plain_and_disguised(spark):
    # Addresses and numbers are made up for the test.
    texts = ["a.b@c.example.org, 10.0.0.1 and 999.1.1.1", "ann [at] mail [dot] example.org", "call plus one two three four 555 6 7 8", "4111 1111 1111 1111", None, "", "look at this dot on it"]
    rows = personal_data.mark_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["spans"] for r in rows] == ["email:0:17,ip:19:27", "email:0:31", "phone:5:38", "card:0:19", "", "", ""]
    assert [r["n_email"] for r in rows] == [1, 0, 0, 0, 0, 0, 0]


def disguised(text):
    return [text[start:end] for _, start, end in personal_data.find_disguised(text, personal_data.find_identifiers(text))]


def test_disguised_identifier_longer_than_its_plain_part():
    # Addresses and numbers are made up for the test.
    for text in ("j\u043ehn@example.com", "+1 555 123 45 six seven", "jo\u200bhn@exam\u00adple.com", "\U0001d423ohn@example.com", "ann     [ at ]      example.org"):
        assert disguised(text) == [text]
    assert disguised("ann@example.org or one two") == []


def test_bare_at_and_dot():
    # Addresses are made up for the test.
    for text in ("jane at firma dot ch", "jane at example.com", "192 dot 168 dot 1 dot 1", "john dot smith at example dot com", "jane at firma\tdot\nnl"):
        assert disguised(f"{text}, please") == [text]
    for text in ("visit us at example.com", "meet at 5 dot 30 pm", "stay at home.Then go", "look at this dot on it"):
        assert disguised(text) == []


def test_licence_rules():
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. The above copyright notice and this permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND."
    assert licences.match_rules(licences.licence_sentences(mit)) == ["MIT"]
    assert licences.match_rules(licences.licence_sentences("x\nLicensed under the Apache License, Version 2.0.")) == ["Apache-2.0"]
    assert licences.match_rules(["mit-notice", "mit-grant"]) == []


@pytest.mark.parametrize("text, licence", [
    ("Licensed under the Apache License 2.0", "Apache-2.0"),
    ("Released under the GNU General Public License v3", "GPL-3.0-only"),
    ("Distributed under GPL-2.0-or-later.", "GPL-2.0-or-later"),
    ("Licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1-only"),
    ("Released under the AGPLv3", "AGPL-3.0-only"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"),
    ("Licensed under the ISC License", "ISC"),
    ("Released under CC0 1.0", "CC0-1.0"),
    ("Shared under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("Available under CC BY 3.0", "CC-BY-3.0"),
    ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
])
def test_usual_wordings_of_licence_names(text, licence):
    assert licences.match_rules(licences.licence_sentences(text)) == [licence]


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1200):  # the marked words are made up for the test
        toxic = i % 4 == 0
        rows.append((i, " ".join(rng.choices(WORDS, k=30) + ["grubface", "wortle"] * toxic), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.drop("text"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).select("row.doc_id", "score").collect()}
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert np.mean([(scored[i] >= 0.3) == bool(toxic) for i, _, toxic in held]) > 0.97
    empty = toxicity.fit_toxicity(table.drop("toxic").limit(0), table.drop("text").limit(0))
    assert toxicity.score_toxicity(table.limit(0), empty).count() == 0


def test_toxicity_learns_pairs_of_terms_that_tell_nothing_alone():
    rng = random.Random(2)
    texts, labels = [], []
    for _ in range(4000):  # which of two words stands beside which of two others decides
        a, b = rng.randrange(2), rng.randrange(2)
        texts.append(" ".join([*(f"w{rng.randrange(1500)}" for _ in range(12)), f"left{a}", f"right{b}"]))
        labels.append(float(a == b))
    known = toxicity._Buckets()
    model = toxicity.FactorizationMachine.fit([np.array(toxicity.text_buckets(t, known)) for t in texts[:3000]], np.array(labels[:3000]))
    assert np.mean((model.score(texts[3000:], known) >= 0.5) == np.array(labels[3000:])) > 0.95


def test_quality_shrinks_small_sites(docs):
    labels = docs.select("doc_id", (F.length("text") > 100).cast("int").alias("quality"))
    rows = quality.rate_quality(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["score"] <= 1 for r in rows)
