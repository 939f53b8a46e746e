"""Embeddings, fingerprints and benchmark passages against comparisons of all pairs."""

import itertools
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clicklab.llm import decontaminate, groups, queries, simhash, vectors

DATA = os.environ["TEST_DATA_DIR"]


def components(ids, linked):
    """Smallest reachable id of each row by repeated minimum over a matrix of links."""
    linked, label = linked | np.eye(len(ids), dtype=bool), np.array(ids)
    while True:
        lower = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
        if (lower == label).all():
            return label.tolist()
        label = lower


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 200)] + [(7, 7), (300, 200)]
    found = groups.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in range(31)} | {i: 100 for i in range(100, 200)} | {300: 200, 200: 200}
    assert {r.id: r.component for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("part_rows", [16, 2048])
def test_vectors_match_all_pairs(spark, part_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 32))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.12, size=32)).tolist(), i % 2) for i in range(150)]
    rows += [(200 + i, rows[i % 3][1], rows[i % 3][2]) for i in range(12)]  # copies
    rows += [(300, None, 1), (301, [0.0] * 32, 1), (302, [float("nan")] * 32, 1), (303, [], 1), (304, rows[0][1], None)]
    rows += [(305, [None, 1.0], 1), (306, [1.0, 0.0], 1), (307, [1e300, 1e280], 1), (308, [float("inf"), 1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("links", F.lit("own"))
    found = vectors.near_duplicate_vectors(df, part_rows=part_rows).sort("vec_id").collect()
    linked = np.zeros((len(rows), len(rows)), bool)
    for i, (_, v, k) in enumerate(rows):
        for j, (_, w, m) in enumerate(rows):
            usable = k is not None and k == m and v and w and len(v) == len(w) and None not in v + w and np.isfinite(v + w).all()
            if i != j and usable and any(v) and any(w):
                a, b = np.array(v) / max(map(abs, v)), np.array(w) / max(map(abs, w))
                linked[i, j] = a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
    assert linked.sum() > 200
    assert [r.n_links for r in found] == linked.sum(axis=1).tolist()
    assert [r.component_id for r in found] == components([r[0] for r in rows], linked)


def print_by_definition(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprints_match_their_definition(spark, monkeypatch):
    texts = [None, "", " \n", "One", "a b c", "A b\x0bc\td e a b c d", "Été  x   y z K", "w " * 999]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = simhash.near_duplicates(rows).sort("doc_id").collect()
    assert [int(r.fingerprint, 16) for r in found] == [print_by_definition(t) for t in texts]
    assert [len(r.fingerprint) for r in found] == [16] * len(texts)
    monkeypatch.setattr(simhash, "_STRETCH", 7)  # long texts are read in stretches
    assert [simhash.simhash(t or "") for t in texts] == [print_by_definition(t) for t in texts]


@pytest.mark.parametrize("shard_rows", [4, 2048])
def test_fingerprint_links_match_all_pairs(spark, shard_rows):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1]
    for v in list(values):
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                v ^= 1 << bit
            values.append(v)
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    found = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "print long"), 4, shard_rows).collect()
    bits = np.array(values, np.int64).view(np.uint64)
    linked = np.bitwise_count(bits[:, None] ^ bits) <= 4
    want = {v: c for v, c, n in zip(values, components(values, linked), linked.sum(axis=1)) if n > 1}
    assert {r.print: r.component for r in found} == want


def test_masks_leave_no_pair_apart():
    rng = random.Random(1)
    for prints in (1, 1 << 24, 1 << 34):
        masks = simhash._masks(prints, 4, 2048)
        for _ in range(500):
            change = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(m & change == 0 for m in masks)


def test_leaks_with_changed_words(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    item = rng.sample(words, 40)
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    filler = lambda n: rng.choices(words, k=n)
    texts = {
        1: filler(50) + item + filler(50),
        2: filler(20) + changed + filler(500),
        3: item[5:19],
        4: filler(400),
        5: item[:6] + filler(30) + item[20:26],
        6: [w.upper() + "," for w in item],
    }
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(7, None), (8, ""), (1, " ".join(texts[1])), (None, "x " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("seed", F.lit("own"))
    items = [(10, " ".join(item)), (11, " ".join(item)), (12, None), (13, "short one"), (14, " ".join(filler(40)))]
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(d, i) for d in (1, 2, 3, 6) for i in (10, 11)]
    assert {r.first_word for r in found if r.doc_id == 1} == {50}


def test_short_items_within_a_longer_one(spark):
    words = [f"w{i}" for i in range(40)]
    items = [(0, " ".join(words))] + [(i, " ".join(words[i : i + 8])) for i in range(10, 14)]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(r.item_id for r in found) == [0, 10, 11, 12, 13]


def test_items_of_every_length(spark):
    words = [f"w{i}" for i in range(200)]
    texts, items, want = [], [], []
    for n in range(1, 16):
        item = words[n * 10 : n * 10 + n]
        items.append((n, " ".join(item)))
        # Copied whole, and for each way to change a fifth of 8 words or more.
        ways = [()] + [c for c in itertools.combinations(range(n), n // 5 if n >= 8 else 0) if c][:60]
        for change in ways:
            changed = [w if i not in change else "other" for i, w in enumerate(item)]
            want.append((len(texts), n))
            texts.append((len(texts), " ".join(["before"] * 5 + changed + ["after"] * 5)))
    found = decontaminate.find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == want


def test_repeated_words_are_joined_once(spark):
    docs = spark.createDataFrame([(1, "la " * 3000 + "end"), (2, "la la")], "id long, text string")
    seeds = decontaminate._seed_table(docs, [])
    assert seeds.count() < 60 * len(decontaminate.MASKS)
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(5, "la " * 300)], "item_id long, text string"), "id")
    assert [(r.id, r.item_id, r.first_word) for r in found.collect()] == [(1, 5, 0)]


def test_stored_leaks_match_shared_word_runs(spark):
    folder = os.path.join(DATA, "sf0.01")
    runs = lambda text: {tuple(w[i : i + 13]) for w in [re.findall(r"\w+", (text or "").lower())] for i in range(len(w) - 12)}
    items = [(r.item_id, runs(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    docs = [(r.doc_id, runs(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}
    assert found == {(d, i) for d, a in docs for i, b in items if a & b}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
