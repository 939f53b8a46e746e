"""Lookup joins whose broadcast side is sized before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, shipped whole to every executor (a string-keyed
# table of this size takes roughly 50-100 MB there).
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS, rows: int | None = None) -> tuple[DataFrame, bool]:
    """Return the table, hinted for broadcast when its counted size is within ``max_rows``."""
    n = table.count() if rows is None else rows
    if n <= max_rows:
        return F.broadcast(table), True
    return table, False


def miss_key(value: Column, salt_from: Sequence[Column], spread: int = 4096) -> Column:
    """A join key for a value known never to match: spread across partitions.

    Vocabulary values never contain a line feed, so a key starting with one
    cannot match, and the salt keeps such rows from piling into one task.
    """
    salt = F.pmod(F.xxhash64(*salt_from), F.lit(spread))
    return F.concat(F.lit("\n"), salt.cast("string"))
