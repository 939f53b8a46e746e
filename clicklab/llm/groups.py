"""Pairwise work inside groups of any size, and the groups that links form.

``pair_tiles`` cuts each group into parts of bounded size and makes one tile per pair
of parts, so a group holding a third of all rows becomes many equal tasks.  A tile
reports the groups it finds as (row, smallest linked row) instead of listing pairs;
``connected_components`` joins these over all tiles.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.llm.work import materialise


def pair_tiles(rows: DataFrame, keys: Sequence[str], row_id: str, part_rows: int) -> DataFrame:
    """Copy each row to the tiles (keys, ``tile_a``, ``tile_b``) of its group.

    Any two rows of a group meet in exactly one tile as rows of the parts ``tile_a`` and
    ``tile_b`` (their ``part``), or in the tile of their common part.  Parts hold about
    ``part_rows`` rows.  Groups of one row have no pairs and are left out.
    """
    keys = list(keys)
    parts = rows.groupBy(*keys).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    parts = parts.select(*keys, F.ceil(F.col("_rows") / part_rows).cast("int").alias("_parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    return (
        rows.join(parts, keys)
        .withColumn("part", F.pmod(F.xxhash64(row_id), F.col("_parts")).cast("int"))
        .withColumn("_other", other)
        .withColumn("tile_a", F.least("part", "_other"))
        .withColumn("tile_b", F.greatest("part", "_other"))
        .drop("_parts", "_other")
    )


def merge_links(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of ``left[i]`` and ``right[i]``; ``root`` maps each row to its group's first row."""
    while True:
        a, b = root[left], root[right]
        differ = a != b
        if not differ.any():
            return root
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, above := root[root]):
            root = above


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id in the edges (``a``, ``b``); component: its smallest reachable id.

    Alternates two steps until no edge changes: neighbours above a row are attached to the
    smallest row around it, then neighbours below it are.  Every round is a few joins and
    aggregations whose result is written to shared storage.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links, state = _settled(links.filter("u != v"))
    while True:
        around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        upper = around.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = upper.groupBy("u").agg(F.min("v").alias("m"))
        lower = upper.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        before = state
        links, state = _settled(lower.unionByName(lowest.withColumnRenamed("m", "v")))
        if state == before:
            break
    roots = links.select(F.col("v").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links, written, and a digest that changes when they do."""
    links = materialise(links.distinct(), "links")
    return links, tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
