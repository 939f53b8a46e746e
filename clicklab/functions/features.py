"""Model feature expressions: integer buckets, categorical slots and hashed crosses.

Feature layout of one example, in block order:

* bucket block: ``boundaries + 1`` slots starting at 0;
* one block of ``slots`` indicator slots per categorical column;
* optionally one block of ``cross_buckets`` slots for the hashed cross.

An inactive member (unknown categorical, or a cross with an inactive member)
sets no slot at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklab import spec


def bucket_boundaries(count: int = spec.DEFAULT_BOUNDARIES) -> list[float]:
    """Boundaries 1.5^j - 0.51 for j = 0 .. count-1 (0.49, 0.99, 1.74, 2.865 for four)."""
    return [1.5**j - 0.51 for j in range(count)]


def bucketize(value: Column, boundaries: int | Sequence[float] = spec.DEFAULT_BOUNDARIES) -> Column:
    """Left-closed bucket index: the number of boundaries at or below the value.

    ``boundaries`` is how many of the fixed ones to use, or a list of learned ones.
    """
    limits = bucket_boundaries(boundaries) if isinstance(boundaries, int) else boundaries
    parts = [(value >= F.lit(b)).cast("int") for b in limits]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def categorical_slot(vocab_id: Column, slots: int = spec.DEFAULT_SLOTS) -> Column:
    """Indicator slot of a vocabulary id, wrapping ids at ``slots``; null for -1."""
    return F.when(vocab_id >= 0, vocab_id % F.lit(slots).cast("bigint"))


def cross_slot(members: list[Column], buckets: int = spec.DEFAULT_CROSS_BUCKETS) -> Column:
    """Hashed cross of slot numbers; null when any member is null.

    The key joins the members in decimal with a vertical bar (``3|7``).  Its slot is
    the integer value of the first 15 hex digits of the key's MD5 digest, modulo
    ``buckets``.  ``concat`` yields null for a null member, so the cross is inactive then.
    """
    parts: list[Column] = []
    for i, m in enumerate(members):
        if i:
            parts.append(F.lit("|"))
        parts.append(m.cast("string"))
    key = F.concat(*parts)
    digest60 = F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")
    return F.pmod(digest60, F.lit(buckets).cast("bigint"))


def feature_width(
    boundaries: int = spec.DEFAULT_BOUNDARIES,
    slots: int = spec.DEFAULT_SLOTS,
    n_categoricals: int = len(spec.CATEGORICAL_FEATURES),
    cross_buckets: int | None = None,
) -> int:
    """Number of indicator slots, bias excluded."""
    width = boundaries + 1 + n_categoricals * slots
    return width + (cross_buckets or 0)


def active_indices(
    bucket: Column,
    cat_slots: list[Column],
    cross: Column | None = None,
    boundaries: int = spec.DEFAULT_BOUNDARIES,
    slots: int = spec.DEFAULT_SLOTS,
) -> Column:
    """Ascending global indices of the active slots; inactive members are omitted."""
    members = [bucket.cast("bigint")]
    offset = boundaries + 1
    for s in cat_slots:
        members.append(s + F.lit(offset).cast("bigint"))
        offset += slots
    if cross is not None:
        members.append(cross + F.lit(offset).cast("bigint"))
    return F.filter(F.array(*members), lambda x: x.isNotNull())


def sigmoid(logit: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
