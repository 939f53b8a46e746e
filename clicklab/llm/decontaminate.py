"""Benchmark passages in training text, found with spaced seeds.

A seed is the hash of the words that a fixed mask selects from a short window; the words under
the mask's gaps may differ.  Documents and benchmark items are joined on their seeds.  Each
match carries the words around it, and counts only if, in line with the seed, some stretch of
``OVERLAP`` words (or the whole item, when shorter) agrees in all but a fifth of them.

Items below 12 words also have a short mask without gaps: some such run is left whole when a fifth of 8 to 11
words changes; items below 8 words are looked up whole.  Texts use a short mask only if some item
needs it.  A text that repeats itself has each of its equal seeds with equal words around only once.

Most windows of a corpus share no seed with the benchmark.  A bit filter of the benchmark's seeds,
whose size follows their number up to a fixed limit, drops them before the join, so little of
the corpus is moved.  A full filter would only let more windows through to the join.

Words are runs of letters, digits and non-ASCII characters, compared in lower case.  Null
and empty texts have no seeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.llm.work import materialise

MASKS = ("11101011", "110100111", "1110010101")
#: Words compared at once at least, and the share of them that must agree.
OVERLAP, AGREE = 13, 0.8
_CONTEXT = OVERLAP + max(map(len, MASKS)) + OVERLAP
_BLANK = re.compile(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]")
_TO_BLANK = bytes(32 if _BLANK.match(bytes([b])) else b for b in range(256))
#: The filter has 2 ** these bits at least and at most.
_FILTER_BITS = (24, 30)
#: Words hashed together.
_STRETCH = 1 << 16


def _short_mask(words: int) -> str | None:
    """The mask that only items of so many words need."""
    return "1" * (words if words < 8 else 4 if words < 10 else 3) if words < 12 else None


def _word_codes(text: str) -> np.ndarray:
    words = text.lower().encode().translate(_TO_BLANK).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _seeds(codes: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each window of the mask's length."""
    n = max(0, len(codes) - len(mask) + 1)
    seed = np.full(n, int(mask, 2), np.uint64)
    for i, bit in enumerate(mask):
        if bit == "1":
            seed *= np.uint64(0x9E3779B97F4A7C15)
            seed += codes[i : i + n]
    return seed ^ (seed >> np.uint64(29))


def _known(seeds: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Positions of the seeds that the filter may hold: all of them, as neighbours can belong to different items."""
    last, at = np.uint64(8 * len(bits) - 1), np.arange(len(seeds))
    for shift in (0, 32):
        place = ((seeds[at] >> np.uint64(shift)) & last).view(np.int64)
        at = at[(bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
    return at


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to arrays of many words: ids, start and end of each text, and the codes.

    Between texts stands a gap of zeros as long as the words around a seed.
    """
    gap = np.zeros(_CONTEXT, np.uint64)
    ids, starts, ends, codes, length = [], [], [], [gap], len(gap)
    for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
        words = _word_codes(text.as_py() or "")
        ids.append(doc)
        starts.append(length)
        ends.append(length + len(words))
        codes += [words, gap]
        length = ends[-1] + len(gap)
        if length > _STRETCH:
            yield np.array(ids), np.array(starts), np.array(ends), np.concatenate(codes)
            ids, starts, ends, codes, length = [], [], [], [gap], len(gap)
    if ids:
        yield np.array(ids), np.array(starts), np.array(ends), np.concatenate(codes)


def _seed_rows(
    batches: Iterator[pa.RecordBatch], bits: np.ndarray | None, short_masks: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """(id, mask, seed, at, around) of the seeds in (id, text); around: 4-byte codes of the words near the seed.

    Without ``bits`` the texts are benchmark items, which use no short mask but their own.
    """
    for batch in batches:
        for ids, starts, ends, codes in _stretches(batch):
            short = codes.astype(np.uint32)
            short[codes != 0] |= 1  # 0: no word
            own_masks = np.array([_short_mask(n) for n in (ends - starts).tolist()])
            for mask in (*MASKS, *short_masks):
                seeds = _seeds(codes, mask)
                at = np.arange(len(seeds)) if bits is None else _known(seeds, bits)
                text = np.searchsorted(starts, at, "right") - 1
                inside = (text >= 0) & (at + len(mask) <= ends[text])
                if bits is None and mask in short_masks:
                    inside &= own_masks[text] == mask
                at, text = at[inside], text[inside]
                around = np.lib.stride_tricks.sliding_window_view(short, _CONTEXT)[at - OVERLAP]
                once = _first_of_each(text, around)
                at, text, around = at[once], text[once], around[once]
                fixed = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(4 * _CONTEXT), len(at), [None, pa.py_buffer(np.ascontiguousarray(around))]
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text]), pa.array([mask] * len(at), pa.string()), pa.array(seeds[at].view(np.int64)), pa.array(at - starts[text]), fixed.cast(pa.binary())],
                    names=["id", "mask", "seed", "at", "around"],
                )


def _first_of_each(text: np.ndarray, around: np.ndarray) -> np.ndarray:
    """First window of each text with the same words around; equal words around mean equal seeds."""
    rows = np.column_stack([text.astype(np.uint32), around])
    _, first = np.unique(np.ascontiguousarray(rows).view(np.dtype((np.void, rows.shape[1] * 4))), return_index=True)
    return np.sort(first)


def _seed_table(texts: DataFrame, short_masks: Sequence[str], bits: np.ndarray | None = None) -> DataFrame:
    columns = "id long, mask string, seed long, at long, around binary"
    return texts.mapInArrow(lambda batches: _seed_rows(batches, bits, short_masks), columns)


def _filter_bits(seeds: DataFrame) -> np.ndarray:
    """Two bits for each seed, set in a packed array of at most 2 ** 30 bits."""
    least, most = _FILTER_BITS
    size = min(most, max(least, (32 * seeds.count()).bit_length()))
    last = F.lit((1 << size) - 1)
    places = F.array(F.col("seed").bitwiseAND(last), F.shiftrightunsigned("seed", 32).bitwiseAND(last))
    bit = F.col("bit") + 1  # the bitmap functions count from 1
    pages = (
        seeds.select(F.explode(places).alias("bit"))
        .groupBy(F.bitmap_bucket_number(bit).alias("page"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    )
    packed = np.zeros((1 << size) // 8, np.uint8)
    for row in pages.toLocalIterator():
        page = np.frombuffer(row["bits"], np.uint8)
        start = (row["page"] - 1) * len(page)
        packed[start : start + len(page)] = page[: len(packed) - start]
    return packed


def _agreement(document: pd.Series, item: pd.Series) -> pd.Series:
    """Largest share of equal words over stretches of OVERLAP words, or over all of a shorter item."""
    if not len(document):
        return pd.Series(dtype="float64")
    a, b = (np.frombuffer(b"".join(s), np.uint32).reshape(-1, _CONTEXT) for s in (document, item))
    equal = np.cumsum(np.pad((a == b) & (b != 0), ((0, 0), (1, 0))), axis=1)
    words = (b != 0).sum(axis=1)
    best = (equal[:, OVERLAP:] - equal[:, :-OVERLAP]).max(axis=1)
    return pd.Series(np.where(words < OVERLAP, equal[:, -1] / np.maximum(words, 1), best / OVERLAP))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """(``doc_id``, ``item_id``, ``first_word``, ``agreement``) for each document and item that share a passage.

    first_word: where the first joined seed starts in the document, in words from 0.  Rows
    whose id is null can't be named and are left out.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), text).filter("id is not null")
    every = sorted({_short_mask(n) for n in range(1, 12)})
    items = materialise(_seed_table(items, every), "benchmark-seeds")
    needed = [r["mask"] for r in items.select("mask").distinct().collect() if r["mask"] in every]
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), text).filter("id is not null")
    found = _seed_table(texts, needed, _filter_bits(items))
    agreement = F.pandas_udf(_agreement, "double")
    items = items.select(F.col("id").alias("item"), "seed", F.col("around").alias("item_around"))
    return (
        found.join(items, "seed")
        .withColumn("agreement", agreement("around", "item_around"))
        .filter(F.col("agreement") >= AGREE)
        .groupBy(F.col("id").alias(doc_id), F.col("item").alias(item_id))
        .agg(F.min("at").alias("first_word"), F.max("agreement").alias("agreement"))
    )
