"""Near-duplicate embeddings by int8 tile products with error bounds.

Every vector is scaled to unit length and rounded to int8 codes; the length of what rounding
took away is kept.  The product of two code vectors then lies within a known distance of the
cosine, so most pairs are decided by the codes alone and only those whose bounds enclose
the threshold are computed in double precision.  Tiles of bounded size hold the codes of two
parts of a label; integer products of codes are exact in single precision.

Vectors are compared only when labels are equal and not null.  A vector that is null, empty
or zero, or has null or non-finite components, links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.llm.groups import connected_components, merge_links, pair_tiles
from clicklab.llm.work import materialise

#: Longest vector whose int8 products stay below 2**24, so single precision adds them exactly.
_EXACT_LENGTH = 1040
#: Rows of a tile that are multiplied at once.
_STRIP = 256
#: More than double precision can lose in a cosine of unit vectors.
_ROUNDING = 1e-12


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each vector its unit vector (doubles), int8 codes, the codes' scale and their rounding error."""
    for batch in batches:
        columns = {"unit": [], "codes": [], "scale": [], "error": []}
        for vector in batch.column("vector"):
            unit = np.array(vector.values, dtype=np.float64)
            unit /= np.abs(unit).max()  # keeps very large and very small components in range
            unit /= np.linalg.norm(unit)
            scale = np.abs(unit).max() / 127
            codes = np.rint(unit / scale).astype(np.int8)
            columns["unit"].append(unit.tobytes())
            columns["codes"].append(codes.tobytes())
            columns["scale"].append(scale)
            columns["error"].append(float(np.linalg.norm(unit - scale * codes)))
        keep = batch.select(["id", "copies", "label", "length"])
        yield pa.RecordBatch.from_arrays(
            [*keep.columns, *[pa.array(v, pa.binary() if k in ("unit", "codes") else pa.float64()) for k, v in columns.items()]],
            names=[*keep.schema.names, *columns],
        )


def tile_links(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """(id, links, root) of the rows with links in one tile: linked vectors, and the smallest linked id."""
    tile = tile.sort_values("id", ignore_index=True)
    ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
    length = int(tile["length"].iloc[0])
    codes = np.frombuffer(b"".join(tile["codes"]), np.int8).reshape(-1, length)
    codes = codes.astype(np.float32 if length <= _EXACT_LENGTH else np.float64)
    units = np.frombuffer(b"".join(tile["unit"]), np.float64).reshape(-1, length)
    scale, error, part = tile["scale"].to_numpy(), tile["error"].to_numpy(), tile["part"].to_numpy()
    left, right = np.flatnonzero(part == tile["tile_a"]), np.flatnonzero(part == tile["tile_b"])
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    other = codes[right].T
    for at in range(0, len(left), _STRIP):
        rows = left[at : at + _STRIP]
        near = (codes[rows] @ other).astype(np.float64) * scale[rows, None] * scale[right]
        # |cosine - near| <= e + f + e f for vectors with rounding errors e and f
        bound = error[rows, None] + error[right] + error[rows, None] * error[right] + _ROUNDING
        linked = near - bound >= threshold
        i, j = np.nonzero((near + bound >= threshold) & ~linked)
        for k in range(0, len(i), 1 << 14):
            a, b = i[k : k + (1 << 14)], j[k : k + (1 << 14)]
            linked[a, b] = np.einsum("ij,ij->i", units[rows[a]], units[right[b]]) >= threshold
        linked &= rows[:, None] != right
        links[rows] += linked @ copies[right]
        if left[0] != right[0]:
            links[right] += copies[rows] @ linked
        i, j = np.nonzero(linked)
        root = merge_links(root, rows[i], right[j])
    has = links > 0
    return pd.DataFrame({"id": ids[has], "links": links[has], "root": ids[root[has]]})


def near_duplicate_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    threshold: float = 0.98,
    part_rows: int = 2048,
) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``) for every row.

    n_links counts the other rows with a cosine of at least ``threshold``; component_id is the
    smallest id reachable over links.  Equal vectors are compared once and counted as often
    as they occur.  Repeated ids are rows like any other.
    """
    rows = vectors.select(
        F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = (
        rows.filter(usable)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .select("*", F.size("vector").alias("length"), F.monotonically_increasing_id().alias("id"))
    )
    classes = materialise(classes, "vector-classes")  # which also fixes the numbers
    kind = classes.schema["label"].dataType.simpleString()
    coded = classes.mapInArrow(
        _codes,
        f"id long, copies long, label {kind}, length int, unit binary, codes binary, scale double, error double",
    )
    tiles = pair_tiles(coded, ["label", "length"], "id", part_rows).groupBy("label", "length", "tile_a", "tile_b")
    found = tiles.applyInPandas(lambda tile: tile_links(tile, threshold), "id long, links long, root long")
    found = materialise(found, "vector-links")
    component = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        classes.join(links, "id", "left")
        .join(component, "id", "left")
        .select(
            F.col("label").alias("_label"),
            F.col("vector").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
            "first_id",
        )
    )
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(first, "component")
    same = (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")) & usable
    return rows.join(classes, same, "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
