"""Token files against the tokenizers library, document by document."""

import os
import random
import zlib
from glob import glob

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from clicklab.llm import queries, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


def ids_of(library, text, end=()):
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, *end], dtype="<u4").tobytes()


def test_ids_equal_the_library(library):
    parts = ["a", "Word", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1f", "\0", " ", "\n", ",", "a1", "\x85", "'s", "'", "é", "漢字", "12", "!?", "<|endoftext|>", "😀", "​"]
    rng = random.Random(7)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(30_000)]
    made = token_files.TokenIds(open(TOKENIZER, encoding="utf-8").read(), most_bytes=40_000)
    for text in texts:
        assert made.encode(text) == ids_of(library, text), text
        assert made.held_bytes <= 20_000


def test_round_trip(spark, scratch, library):
    rows = [(i * 7 % 100, f"text number {i} " * (i % 9), "own") for i in range(100)]
    rows += [(5, "again", "own"), (None, "no id", None), (None, None, None), (-3, "", None), (1 << 40, "long " * 30_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(7)
    token_files.write_tokens(docs, f"{scratch}/files", TOKENIZER, 2, file_bytes=500)
    found = token_files.read_tokens(spark, f"{scratch}/files").orderBy("part", "number", "start").collect()
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [(r.doc_id, r.ids) for r in found] == [(d, ids_of(library, t, [2])) for d, t, _ in want]
    places = token_files.token_places(spark, f"{scratch}/files").orderBy("start").collect()
    starts = np.cumsum([0] + [len(r.ids) // 4 for r in found])
    assert [(r.doc_id, r.start, r.ids_crc32) for r in places] == [
        (r.doc_id, s, zlib.crc32(r.ids)) for r, s in zip(found, starts.tolist())
    ]
    some = token_files.read_tokens(spark, f"{scratch}/files", [5, 14]).collect()
    assert sorted(r.doc_id for r in some) == [5, 5, 14]

    files = glob(f"{scratch}/files/part-*")
    assert len(files) > 5
    # Any zstandard reader unpacks a whole file.
    whole = zstandard.ZstdDecompressor().stream_reader(open(files[0], "rb"), read_across_frames=True).read()
    entries, _ = token_files.seek_table(open(files[0], "rb").read())
    assert len(whole) == 4 * entries["tokens"].sum()


def test_damage_is_an_error(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), f"{scratch}/files", TOKENIZER, 2)
    [name] = glob(f"{scratch}/files/part-*")
    file = open(name, "rb").read()
    entries, _ = token_files.seek_table(file)
    other = zstandard.ZstdCompressor().compress(np.array([9, 9, 2], dtype="<u4").tobytes())
    assert len(other) == entries["bytes"][0]
    os.makedirs(f"{scratch}/damaged")
    with open(f"{scratch}/damaged/part", "wb") as damaged:
        damaged.write(other + file[len(other) :])
    with pytest.raises(Exception, match="damaged"):
        token_files.read_tokens(spark, f"{scratch}/damaged").collect()


def test_no_documents(spark, scratch):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/files", TOKENIZER, 2)
    assert token_files.token_places(spark, f"{scratch}/files").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_documents(spark, library, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    start, want = 0, []
    for doc, text in sorted(docs, key=lambda r: (r.doc_id, r.text or "")):
        ids = ids_of(library, text, [2])
        want.append((doc, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    found = queries.document_token_places(spark, folder)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert found.dtypes == [("doc_id", "bigint"), ("start", "bigint"), ("n_tokens", "bigint"), ("ids_crc32", "bigint")]
