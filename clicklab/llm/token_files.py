"""Token ids of whole corpora in compressed binary files, each document readable by itself.

A file is a row of zstandard frames, so any zstandard tool can unpack it:

* one frame per document: its token ids as little-endian unsigned 32-bit integers;
* a skippable frame with the seek table: per document its id, the bytes of its frame, its number of
  tokens and the CRC-32 of its ids; then the place of the file in the corpus;
* an empty skippable frame.

Readers find a document through the seek table and unpack only its frame.  They check its
CRC-32 and raise an error if it differs.

Documents are written in ascending order of their id (null first; rows of one id by text).  Spark's text
writer stores the files, so they can go to any storage that Spark reaches, and a lost or repeated task
leaves no partial or double file; its line separator is the empty frame.  Null texts count as
empty, repeated rows are written each time, and an empty table gives no documents.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Collection, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklab.llm.work import materialise
from clicklab.operators.joins import broadcast_if_small
from clicklab.operators.ordering import running_totals

#: Bytes after which a task starts another file.
FILE_BYTES = 32 << 20
#: Magic number and length 0 of a skippable frame: all ASCII, as a separator of lines must be.
_EMPTY_FRAME = "P*M\x18\0\0\0\0"
_SEEK_TABLE = (0x184D2A5E).to_bytes(4, "little")
#: Runs of spaces that form more than one token at other places than before their last one.
_LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")
_LAST_SPACE = re.compile(r"(?=[ \n]\S)")
#: Letters, then ASCII marks and digits but no apostrophe, which can start a token with the letters after it.
_PLAIN_WORD = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-@\[-`{-~]*)")
_ENTRY = np.dtype([("doc_id", "<i8"), ("no_id", "u1"), ("bytes", "<u4"), ("tokens", "<u4"), ("crc32", "<u4")])
_END = np.dtype([("part", "<u4"), ("number", "<u4"), ("documents", "<u4")])


class TokenIds(dict):
    """Token ids of texts as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them, as bytes.

    This kind of tokenizer always starts a token at the last blank or line end before another character, and
    where ASCII marks follow letters.  So texts are split there, and the ids of each word are remembered.  Beyond
    ``most_bytes``, words that weren't used lately are forgotten.
    """

    def __init__(self, definition: str, most_bytes: int = 128 << 20):
        kind = json.loads(definition)
        splitter, special = kind["pre_tokenizer"] or {}, kind["added_tokens"]
        if kind["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError("only byte-level tokenizers that split words and leave the text as it is are supported")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in special]
        self.model, spelled = self.tokenizer.model, self.tokenizer.pre_tokenizer.pre_tokenize_str
        #: How the model spells a blank and letters of one or two bytes.
        self.spelling = {ord(c): spelled(c)[0][0] for c in " " + "".join(filter(str.isalpha, map(chr, range(256))))}
        self.most_bytes, self.held_bytes, self.older = most_bytes, 0, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._word(word)
        self[word] = ids
        self.held_bytes += 200 + len(word) + len(ids)
        return ids

    def _word(self, word: str) -> bytes:
        parts = _PLAIN_WORD.fullmatch(word)
        if not parts:
            return self._whole(word)
        if parts[2] != word:
            return b"".join([self[part] for part in parts.groups() if part])
        # Letters are one word to the tokenizer, so its model can be asked directly.
        tokens = self.model.tokenize(word.translate(self.spelling))
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if any(special in text for special in self.special):
            return self._whole(text)
        if "\0" in text or _LONG_SPACE.search(text):
            words = _LAST_SPACE.split(text)
        else:
            words = text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0")
        ids = b"".join(map(self.__getitem__, words))
        if self.held_bytes > self.most_bytes / 2:
            self.older, self.held_bytes = dict(self), 0
            self.clear()
        return ids


@cache
def _token_ids(definition: str) -> TokenIds:
    return TokenIds(definition)


def _file(frames: list[bytes], entries: list[tuple], number: int) -> bytes:
    part = TaskContext.get().partitionId()
    table = np.array(entries, _ENTRY).tobytes() + np.array([(part, number, len(entries))], _END).tobytes()
    return b"".join([*frames, _SEEK_TABLE, len(table).to_bytes(4, "little"), table])


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", file_bytes: int = FILE_BYTES
) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, to a new folder.

    ``doc_id`` is an integer column; ``tokenizer`` is the path of a tokenizers JSON file on the driver.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        encode = _token_ids(definition).encode
        frames, entries, size, number = [], [], 0, 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encode(text.as_py()) + end
                frames.append(pack(tokens))
                entries.append((doc or 0, doc is None, len(frames[-1]), len(tokens) // 4, zlib.crc32(tokens)))
                size += len(frames[-1])
                if size >= file_bytes:
                    yield pa.RecordBatch.from_pydict({"file": [_file(frames, entries, number)]})
                    frames, entries, size, number = [], [], 0, number + 1
        if entries:
            yield pa.RecordBatch.from_pydict({"file": [_file(frames, entries, number)]})

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    # Range partitions keep the order across files: by partition, then by number.
    written = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(files, "file binary")
    lines = written.select(F.col("file").cast("string"))
    lines.write.option("lineSep", _EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path)


def seek_table(file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Entries of the documents of a file, and the file's place in the corpus."""
    stop = len(file) - len(_EMPTY_FRAME)
    end = np.frombuffer(file, _END, count=1, offset=stop - _END.itemsize)[0]
    size = int(end["documents"]) * _ENTRY.itemsize
    return np.frombuffer(file, _ENTRY, int(end["documents"]), stop - _END.itemsize - size), end


def read_tokens(spark: SparkSession, path: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """(``doc_id``, ``part``, ``number``, ``start``, ``ids``) of all documents, or of the given ones.

    ``part`` and ``number`` order the files; ``start`` is the number of tokens before the document in its
    file.  ``ids`` are bytes, four a token.
    """
    types = {"doc_id": pa.int64(), "part": pa.int64(), "number": pa.int64(), "start": pa.int64(), "ids": pa.binary()}

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for file in (content.as_buffer() for content in batch.column(0)):
                entries, end = seek_table(file)
                place = np.cumsum(entries["bytes"], dtype=np.int64) - entries["bytes"]
                start = np.cumsum(entries["tokens"], dtype=np.int64) - entries["tokens"]
                wanted = np.arange(len(entries))
                if doc_ids is not None:
                    wanted = np.flatnonzero(np.isin(entries["doc_id"], list(doc_ids)) & (entries["no_id"] == 0))
                for some in np.array_split(wanted, 1 + len(wanted) // 256):
                    rows = []
                    for i in some.tolist():
                        entry = entries[i]
                        ids = unpack(file.slice(int(place[i]), int(entry["bytes"])))
                        if zlib.crc32(ids) != entry["crc32"]:
                            raise ValueError(f"token ids of document {entry['doc_id']} are damaged")
                        doc = None if entry["no_id"] else int(entry["doc_id"])
                        rows.append((doc, int(end["part"]), int(end["number"]), int(start[i]), ids))
                    if rows:
                        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types.values())]
                        yield pa.RecordBatch.from_arrays(columns, list(types))

    stored = spark.read.format("binaryFile").load(path).select("content")
    return stored.mapInArrow(documents, "doc_id long, part long, number long, start long, ids binary")


def token_places(spark: SparkSession, path: str) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``) of every document; ``start`` counts the tokens of all before it."""
    found = read_tokens(spark, path).select(
        "doc_id", "part", "number", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    found = materialise(found, "token-places")
    files = found.groupBy("part", "number").agg(F.sum("n_tokens").alias("total"))
    files = running_totals(files, [], [F.col("part"), F.col("number")], ["total"], ["with_it"])
    before, _ = broadcast_if_small(files.select("part", "number", (F.col("with_it") - F.col("total")).alias("before")))
    placed = found.join(before, ["part", "number"])
    return placed.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
