"""Near-duplicate documents by SimHash fingerprints, matched with BK-trees.

A fingerprint has a bit set when more than half of the text's shingle hashes have it.  Two
fingerprints link when at most ``radius`` bits differ.  Cut into more blocks than that, they
agree on the remaining blocks, so every fingerprint goes to one shard for each choice of those
blocks and meets all its links there.  A shard holds its fingerprints in a Burkhard-Keller
tree, whose children are keyed by their distance to the parent; a search follows only
children within the radius of its own distance.  Shards are of bounded size, and a
value shared by very many fingerprints is spread over several.

Null texts and texts without words have the fingerprint zero, which links like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.llm.groups import connected_components, merge_links, pair_tiles
from clicklab.llm.work import materialise

_SEED = 42
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes of text whose words are held at once.
_STRETCH = 1 << 22
#: Fingerprints below a node of the tree that are compared one by one.
_LEAF = 24


def _hashes(text: str, words: int) -> Iterator[np.ndarray]:
    """XXH64 of every shingle of ``words`` words, in arrays of bounded size; A-Z count as a-z."""
    data = text.encode().lower()  # bytes: only ASCII letters and blanks are special
    kept: list[bytes] = []
    start, any_shingle = 0, False
    while start < len(data):
        blank = _BLANK.search(data, start + _STRETCH)
        end = blank.start() if blank else len(data)
        kept += data[start:end].split()
        start = end
        if len(kept) >= words:
            line = b" ".join(kept)
            ends = np.cumsum([len(w) + 1 for w in kept])
            first = [0, *ends[:-words].tolist()]
            last = (ends[words - 1 :] - 1).tolist()
            yield np.array([xxhash.xxh64_intdigest(line[a:b], _SEED) for a, b in zip(first, last)], np.uint64)
            any_shingle = True
            kept = kept[len(kept) - words + 1 :]
    if kept and not any_shingle:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(kept), _SEED)], np.uint64)


def simhash(text: str, words: int = 4) -> int:
    """The 64-bit fingerprint of one text."""
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in _hashes(text, words):
        total += len(hashes)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash of a text column as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t or "", words) for t in texts], np.uint64).view(np.int64))

    return signed(text)


class BKTree:
    """Fingerprints (uint64) ordered for searches by Hamming distance."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.nodes: list[tuple[np.ndarray, dict[int, int] | None]] = []
        waiting = [(np.arange(len(values)), None, 0)]
        while waiting:
            rows, above, distance = waiting.pop()
            if above is not None:
                self.nodes[above][1][distance] = len(self.nodes)
            if len(rows) <= _LEAF:
                self.nodes.append((rows, None))
                continue
            parent = len(self.nodes)
            self.nodes.append((rows[:1], {}))
            away = np.bitwise_count(values[rows[1:]] ^ values[rows[0]])
            waiting += [(rows[1:][away == d], parent, int(d)) for d in np.unique(away)]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query row, tree row) at most ``radius`` bits apart.  All queries descend together."""
        pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        waiting = [(0, np.arange(len(queries)))] if len(self.values) else []
        while waiting:
            node, asked = waiting.pop()
            rows, children = self.nodes[node]
            away = np.bitwise_count(queries[asked, None] ^ self.values[rows])
            i, j = np.nonzero(away <= radius)
            pairs.append((asked[i], rows[j]))
            for distance, child in (children or {}).items():
                near = asked[np.abs(away[:, 0].astype(np.int16) - distance) <= radius]
                if len(near):
                    waiting.append((child, near))
        return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def _shard_links(tile: pd.DataFrame, radius: int) -> pd.DataFrame:
    """(a, b) for each fingerprint that links in this tile: itself and one that its links lead to."""
    tile = tile.drop_duplicates("print", ignore_index=True)
    values = tile["print"].to_numpy().view(np.uint64)
    tree_rows, asked_rows = np.flatnonzero(tile["part"] == tile["tile_a"]), np.flatnonzero(tile["part"] == tile["tile_b"])
    asked, found = BKTree(values[tree_rows]).within(values[asked_rows], radius)
    root = merge_links(np.arange(len(values)), asked_rows[asked], tree_rows[found])
    moved = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": tile["print"].to_numpy()[moved], "b": tile["print"].to_numpy()[root[moved]]})


def _masks(prints: int, radius: int, shard_rows: int) -> list[int]:
    """Bit masks of the blocks to agree on, wide enough that a mask's values fill few shards each."""
    blocks = radius + 1
    while blocks < 64 and prints > shard_rows << (64 * (blocks - radius) // blocks) and blocks < radius + 4:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(each, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(prints: DataFrame, radius: int = 4, shard_rows: int = 2048) -> DataFrame:
    """(``print``, ``component``) for each distinct ``print`` that links with another one."""
    n = prints.count()
    masks = _masks(n, radius, shard_rows)
    shards = max(1, n * len(masks) // shard_rows)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    placed = prints.select("print", F.explode(F.transform(keys, lambda k: F.pmod(k, F.lit(shards)))).alias("shard"))
    tiles = pair_tiles(placed, ["shard"], "print", 2 * shard_rows).groupBy("shard", "tile_a", "tile_b")
    edges = tiles.applyInPandas(lambda tile: _shard_links(tile, radius), "a long, b long")
    return connected_components(edges).withColumnRenamed("id", "print")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4
) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) for every row.

    component_id is the smallest id reachable over links.  Repeated rows share a fingerprint
    and so a component.
    """
    prints = docs.select(F.col(doc_id).alias("id"), fingerprint(F.col(text), words).alias("print"))
    prints = materialise(prints, "fingerprints")
    classes = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    linked = link_fingerprints(classes.select("print"), radius)
    classes = classes.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(first, "component").select("print", "component_id")
    return prints.join(classes, "print").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
