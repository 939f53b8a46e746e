"""Language, mixing, shards, token counts and the pipeline."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clicklab.llm import language, mixing, queries, sharding, tokens

DATA = os.environ["TEST_DATA_DIR"]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_language_of_held_out_documents(spark):
    folder = os.path.join(DATA, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = [r for r in queries.language_by_document(spark, folder).collect() if r.held_out]
    assert len(found) > 200 and sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.97 * len(found)


def test_language_of_odd_texts(spark):
    words = {"aa": "lorem ipsum dolor sit amet", "bb": "kvack kvirr brzx tschk wumm"}
    rows = [(i, " ".join(random.Random(i).choices(w.split(), k=60)), k) for i in range(20) for k, w in words.items()]
    rows += [(90, None, "aa"), (91, "123 !?", "bb"), (92, "lorem ipsum", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionaries = language.fit_dictionaries(labelled, excerpts=4, chars=200)
    assert set(dictionaries) == {"aa", "bb"} and max(map(len, dictionaries.values())) <= 4 * 201
    texts = [None, "", "12 34", "dolor amet ipsum", "KVIRR! tschk wumm", "lorem " * 90_000, "qpq jzj " * 200]
    found = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", language.language(F.col("text"), dictionaries).alias("found")
    )
    got = [tuple(r.found) for r in found.sort("i").collect()]
    assert [g[0] for g in got[:6]] == ["und", "und", "und", "aa", "bb", "aa"]
    assert [g[2] for g in got] == [True, True, True, False, False, False, True]
    none = found.select(language.language(F.lit("text"), language.fit_dictionaries(labelled.limit(0))).alias("f"))
    assert none.select("f.lang", "f.rejected").distinct().collect() == [("und", False)]
    half = spark.createDataFrame([("\u00bd \u00b2",)], "text string").select(language.language(F.col("text"), dictionaries).alias("f"))
    assert half.first().f.lang == "und"  # numerals aren't letters


def test_language_without_ids(spark, scratch):
    rows = [(None, f"lorem ipsum dolor {i} sit amet", "aa") for i in range(60)] + [(None, f"kvirr tschk {i} wumm", "bb") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert min(map(len, language.fit_dictionaries(docs).values())) > 300
    found = queries.language_by_document(spark, scratch).collect()
    assert {r.held_out for r in found} == {False} and {r.lang_pred for r in found} == {"aa", "bb"}


def targets_by_sharing(sizes):
    """Share by weight, cap, and share the excess again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s] + 1e-9}
        target |= {s: 3 * sizes[s] for s in full} if full else share
        left, open_ = left - sum(3 * sizes[s] for s in full), open_ - full if full else set()
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    sources = ["b", "B", "aé", "z", None, "tiny", "empty"]
    rows = [(i, rng.choice(sources[:5]), rng.randint(1, 400)) for i in range(900)]
    rows += [(2000 + i, "z", 50) for i in range(900)] + [(5000, "tiny", 7), (5001, "empty", 0)]
    df = spark.createDataFrame(rows, "id long, source string, size long")
    mixed = mixing.with_copies(df, *mixing.mix(df)).collect()
    sizes, taken = Counter(), Counter()
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 3
    want = targets_by_sharing(sizes)
    assert len(mixed) == len(rows) and sum(want.values()) == pytest.approx(sum(sizes.values()))
    for r in mixed:
        assert r.target == pytest.approx(want[r.source])
    assert {s: taken[s] for s in sizes} == pytest.approx(want, rel=0.005, abs=25)
    again = mixing.with_copies(df.repartition(5), *mixing.mix(df)).collect()
    assert sorted((r.id, r.copies) for r in again) == sorted((r.id, r.copies) for r in mixed)


def test_mix_of_skewed_sizes_and_equal_ids(spark):
    """Few long documents among short ones, and rows that share an id or have none."""
    rows = [(i, "long", 100) for i in range(1000)] + [(5000, "long", 50_000)]
    rows += [(None, "none", 60)] * 800 + [(7, "same", 10 + i % 50) for i in range(900)] + [(None, "none", 9000)]
    df = spark.createDataFrame(rows, "id long, source string, size long").repartition(3)
    mixed = mixing.with_copies(df, *mixing.mix(df, weights=(3, 2, 1), exchanges=0)).collect()
    taken, target = Counter(), {r.source: r.target for r in mixed}
    for r in mixed:
        taken[r.source] += r.copies * r.size
        assert r.copies in (int(r.rate), int(r.rate) + 1)
    assert len(mixed) == len(rows) and taken == pytest.approx(target, abs=120)
    again = df.repartition(7)
    again = mixing.with_copies(again, *mixing.mix(again, weights=(3, 2, 1), exchanges=0)).collect()
    assert Counter((r.id, r.size, r.copies) for r in again) == Counter((r.id, r.size, r.copies) for r in mixed)


def test_mix_without_words(spark):
    for rows in ([], [(1, "a", 0), (2, None, 0)]):
        df = spark.createDataFrame(rows, "id long, source string, size long")
        assert [r.copies for r in mixing.with_copies(df, *mixing.mix(df)).collect()] == [0] * len(rows)


def test_shards_fit_their_limit(spark, scratch):
    rows = [(i, "x" * (i % 90), "own") for i in range(2000)]
    rows += [(9000, "y" * 7000, None), (None, None, None), (9001, "", None)] + [(9002, "same" * 100, None)] * 1000 + [(None, "twice" * 400, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").withColumn("_hash", F.lit(1))
    sharded = sharding.assign_shards(docs, 3000)
    found = sharded.collect()
    assert sharded.columns == ["doc_id", "text", "_hash", "shard", "n_bytes", "shard_bytes", "shard_rows"]
    assert sorted((r.doc_id or -1, r.text or "") for r in found) == sorted((a or -1, b or "") for a, b, _ in rows)
    sizes, count = Counter(), Counter(r.shard for r in found)
    for r in found:
        sizes[r.shard] += r.n_bytes
    assert all((sizes[r.shard], count[r.shard]) == (r.shard_bytes, r.shard_rows) for r in found)
    assert all(n <= 3000 or count[s] == 1 for s, n in sizes.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    sharding.write_shards(sharded, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)
    assert sharding.assign_shards(docs.limit(0), 10).count() == 0


def test_tokens_are_the_librarys(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as file:
        counter = tokens.TokenCounter(file.read())
    rng = random.Random(8)
    parts = ["<|endoftext|>", "   ", "\n\n", "it's 'll", " ", "\té漢字\U0001f600", "1234", "!!! ...", " and the", "x" * 700, " " * 150]
    for _ in range(150):
        text = "".join(rng.choices(parts, k=rng.randint(1, 60)))
        want = len(tokenizer.encode(text, add_special_tokens=False))
        assert counter.count(text) == want
        for chunk, overlap in ((100, 10), (257, 40), (1000, 64)):
            assert counter.count(text, chunk, overlap) == want
    texts = [None, "", "one two", "a b " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r.n for r in rows.select("i", tokens.token_count(F.col("text"), TOKENIZER).alias("n")).sort("i").collect()]
    assert got == [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


def test_pipeline_stages_keep_clean_documents(spark):
    folder = os.path.join(DATA, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(docs.limit(3))  # repeated rows
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.materialise(stage(spark, docs, folder), "test-stage")
        assert kept.columns[: len(docs.columns)] == docs.columns
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()
        if name == "language":
            assert docs.join(kept, "doc_id", "left_anti").filter(F.length("text") > 0).isEmpty()
        if name == "near duplicates":
            assert kept.select("doc_id", "text").distinct().count() == kept.count()
        if name == "decontamination":
            leaks = queries.decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
            assert docs.count() > kept.count() >= docs.join(leaks, "doc_id", "left_anti").count()
        docs = kept
    assert docs.count() > 500 and docs.filter("shard is null").isEmpty()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_pipeline_stages_tell_rows_with_one_id_apart(spark, scratch):
    """Null and repeated ids, repeated rows, and columns named like those the stages use."""
    def words(seed):
        return " ".join(random.Random(seed).choices([f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)], k=40))

    leak = words(99)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, words(1)), (None, words(2)), (7, words(3)), (7, words(4)), (8, words(5)), (8, words(5)), (9, words(5))]
    rows += [(7, leak), (None, leak + " end")]
    docs = spark.createDataFrame([(*r, None, "s", 0, "x") for r in rows], "doc_id long, text string, lang string, source string, count int, _language string")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["language"](spark, docs, scratch)
    assert kept.count() == len(rows) and kept.schema == docs.schema
    kept = stages["near duplicates"](spark, kept, scratch)
    assert sorted(r.text for r in kept.filter(~F.col("text").startswith(leak)).collect()) == sorted(words(i) for i in range(1, 6))
    kept = stages["decontamination"](spark, kept, scratch)
    assert sorted(r.text for r in kept.collect()) == sorted(words(i) for i in range(1, 6))
    mixed = stages["mixing"](spark, kept, scratch)
    assert mixed.columns == docs.columns and mixed.count() == 5
    assert stages["sharding"](spark, mixed, scratch).columns[: len(docs.columns)] == docs.columns
