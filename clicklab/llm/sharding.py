"""Shards below a byte limit by extendible hashing.

Rows are placed by the leading bits of a hash.  The directory starts with as many bits as the
total size calls for; only shards above the limit are split on another bit, until each
fits.  A shard is named by its bits, so "01" and "001" hold different rows of one directory.

Repeats of one row hash alike.  If they exceed the limit together, they are numbered, and their
shard is split further on the bits of a hash of those numbers.  So a shard is above the
limit only if it holds a single row that is.  Null texts have no bytes; null ids hash like a value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.llm.work import materialise
from clicklab.operators.joins import broadcast_if_small

_BITS = 64


def _prefix(bits: Column) -> Column:
    """The first ``bits`` bits of a row's path in the directory, as a string of 0 and 1."""
    return F.substring(F.concat("_above", F.lpad(F.bin("_hash"), _BITS, "0")), F.lit(1), bits)


def _bits_for(total: Column, limit: int) -> Column:
    """Bits that cut ``total`` bytes into parts within the limit, if they came out even."""
    return F.greatest(F.lit(1), F.ceil(F.log2(total / limit))).cast("int")


def shard_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """(``shard``, ``shard_bytes``, ``shard_rows``) for rows of (``_above``, ``_depth``, ``_hash``, ``bytes``).

    A row's path is ``_above``, then the bits of its hash; shards start with ``_depth`` bits of it.
    """
    waiting, settled = sizes, []
    while True:
        shards = waiting.groupBy(_prefix(F.col("_depth")).alias("shard")).agg(
            F.sum("bytes").alias("shard_bytes"),
            F.count("*").alias("shard_rows"),
            (F.min("_hash") == F.max("_hash")).alias("_alike"),
        )
        shards = materialise(shards, "shards")
        fits = (F.col("shard_bytes") <= limit) | F.col("_alike")
        settled.append(shards.filter(fits).drop("_alike"))
        over, _ = broadcast_if_small(shards.filter(~fits).select(F.col("shard").alias("_over")))
        if over.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        waiting = waiting.join(over, _prefix(F.col("_depth")) == F.col("_over"), "left_semi")
        waiting = waiting.withColumn("_depth", F.col("_depth") + 1)


def _placed(rows: DataFrame, sizes: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their directory entry as ``found``, and the entries of repeated rows above the limit."""
    directory = materialise(shard_directory(sizes, limit), "shard-directory")
    depths = [r[0] for r in directory.select(F.length("shard")).distinct().sort(F.length("shard")).collect()]
    # A row belongs to the one entry that its path starts with: look it up once for each length.
    placed = rows
    for depth in depths:
        entries = directory.filter(F.length("shard") == depth)
        entry = F.struct("shard", "shard_bytes", "shard_rows").alias(f"_entry{depth}")
        entries, _ = broadcast_if_small(entries.select(F.col("shard").alias(f"_shard{depth}"), entry))
        placed = placed.join(entries, _prefix(F.lit(depth)) == F.col(f"_shard{depth}"), "left")
    found = F.coalesce(*[F.col(f"_entry{d}") for d in depths]) if depths else F.lit(None).cast(
        "struct<shard:string,shard_bytes:bigint,shard_rows:bigint>"
    )
    above = directory.filter((F.col("shard_bytes") > limit) & (F.col("shard_rows") > 1))
    return placed.select("row", "n_bytes", found.alias("found")), above


def assign_shards(docs: DataFrame, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard``, ``n_bytes`` (of the text), ``shard_bytes`` and ``shard_rows``.

    Columns of these names are replaced; all others are kept.
    """
    added = ("shard", "n_bytes", "shard_bytes", "shard_rows")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    # Packed, so that no name of theirs meets one used here.
    row = F.struct(*docs.drop(*added).columns).alias("row")
    hashed = docs.select(row, F.xxhash64(doc_id, text).alias("_hash"), n_bytes.alias("n_bytes"), F.lit("").alias("_above"))
    sizes = materialise(hashed.select("_above", "_hash", F.col("n_bytes").alias("bytes")), "shard-sizes")
    total = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("total"))
    depth = total.select(_bits_for(F.col("total"), limit)).first()[0]
    placed, above = _placed(hashed, sizes.withColumn("_depth", F.lit(depth)), limit)
    if not above.isEmpty():
        repeated = (F.col("found.shard_bytes") > limit) & (F.col("found.shard_rows") > 1)
        numbered = placed.filter(repeated).select(
            "row",
            "n_bytes",
            F.col("found.shard").alias("_above"),
            F.xxhash64(F.monotonically_increasing_id()).alias("_hash"),
            (F.length("found.shard") + _bits_for(F.col("found.shard_bytes"), limit)).alias("_depth"),
        )
        numbered = materialise(numbered, "repeated-rows")  # which also fixes the numbers
        split, _ = _placed(numbered, numbered.withColumnRenamed("n_bytes", "bytes").drop("row"), limit)
        placed = placed.filter(~repeated).unionByName(split)
    return placed.select("row.*", "found.shard", "n_bytes", "found.shard_bytes", "found.shard_rows")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard of an assigned table to its own folder ``shard=<bits>``, by one task each."""
    shards = sharded.select("shard").distinct().count()
    sharded.repartition(max(1, shards), "shard").write.partitionBy("shard").parquet(path)
