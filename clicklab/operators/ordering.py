"""Order-dependent numbering without funnelling a group into one task.

``running_totals`` computes inclusive running sums within groups in a given order.
A plain window partitioned by the group sorts each group in a single task, which
is used only when the whole input is small enough (checked by counting); larger
inputs are range partitioned on (group, order) so a large group spreads over
many tasks.  Each task sums its own slice, the per-slice totals (one row per task
and group) give every slice its offset, and only slices that continue a group from
an earlier task need an offset, so the offset table has at most one row per task.

``random_positions`` assigns a seeded random permutation 0..n-1.  The sort key is a
64-bit hash of a unique row key, so hash buckets are balanced without sampling and
the order does not depend on partitioning or on the number of executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklab import session

_PART = "_slice"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    sums: Sequence[str],
    names: Sequence[str] | None = None,
    partitions: int | None = None,
    window_rows: int = 1_000_000,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` within groups ``by`` in ``order``.

    Rows must be totally ordered by (by, order) for the result to be deterministic.
    The input is checkpointed and counted first.  Up to ``window_rows`` rows, a
    window does the work (no group can exceed that bound).  Beyond it the rows are
    range partitioned and the slices checkpointed, so both passes see the same
    slicing even if executors are lost in between.
    """
    by = list(by)
    sums = list(sums)
    names = list(names or [f"running_{s}" for s in sums])
    session.checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    if df.count() <= window_rows:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", *[F.sum(s).over(w).alias(x) for s, x in zip(sums, names)])
    n = _partitions(df, partitions)
    sort_cols = [F.col(c).asc_nulls_first() for c in by] + list(order)
    sliced = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PART, F.spark_partition_id())
    )
    local_names = [f"_local_{x}" for x in names]
    out_schema = T.StructType(
        sliced.schema.fields + [T.StructField(x, T.DoubleType() if _is_fractional(sliced, s) else T.LongType()) for x, s in zip(local_names, sums)]
    )

    def local_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key = None
        carry = None
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{x: pd.Series(dtype="float64") for x in local_names})
                continue
            values = pdf[sums]
            if by:
                keys = pdf[by]
                starts = np.zeros(len(pdf), dtype=bool)
                starts[0] = True
                for c in by:
                    col = keys[c]
                    prev = col.shift()
                    same = (col == prev) | (col.isna() & prev.isna())
                    starts |= ~same.to_numpy(dtype=bool)
                    starts[0] = True
                group_ids = np.cumsum(starts)
                cum = values.groupby(group_ids).cumsum()
                first_key = tuple(keys.iloc[0].tolist())
                last_key = tuple(keys.iloc[-1].tolist())
                if carry is not None and first_key == carry_key:
                    mask = group_ids == 1
                    cum.loc[mask] = cum.loc[mask].to_numpy() + carry
            else:
                cum = values.cumsum()
                first_key = last_key = ()
                if carry is not None:
                    cum = cum + carry
            carry_key = last_key
            carry = cum.iloc[-1].values
            out = pdf.copy()
            for x, s in zip(local_names, sums):
                out[x] = cum[s].values
            yield out

    local = sliced.mapInPandas(local_sums, out_schema).checkpoint(eager=True)

    totals = local.groupBy(_PART, *by).agg(*[F.sum(s).alias(f"_total_{s}") for s in sums])
    w = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(_PART).alias("_o_slice"),
        *[F.col(c).alias(f"_o_{c}") for c in by],
        *[F.sum(f"_total_{s}").over(w).alias(f"_offset_{s}") for s in sums],
    ).where(F.col(f"_offset_{sums[0]}").isNotNull())
    # At most one offset row per slice: only slices that continue a group from an
    # earlier slice get one.  The table is bounded by the partition count.
    cond = [F.col(_PART) == F.col("_o_slice")] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in by]
    joined = local.join(F.broadcast(offsets), cond, "left")
    result = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            (F.col(lx) + F.coalesce(F.col(f"_offset_{s}"), F.lit(0))).alias(x)
            for lx, s, x in zip(local_names, sums, names)
        ],
    )
    return result


def _is_fractional(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType, T.DecimalType))


def random_positions(
    df: DataFrame,
    key: Sequence[Column],
    seed: int,
    by: Sequence[str] = (),
    name: str = "position",
    buckets: int = 1 << 16,
) -> DataFrame:
    """Add a 0-based position in a seeded random order, within groups ``by``.

    ``key`` must identify a row uniquely (duplicates of content are kept apart by
    it).  Positions are a permutation of 0..n-1 per group.  Rows are spread over
    ``buckets`` hash buckets (balanced by the hash, about a million rows each at
    6.5e10 rows); a bucket's offset is the count of all earlier buckets, from a
    table of one row per group and bucket, and rows are ranked within their
    bucket.  ``by`` is meant for a handful of groups such as data splits.
    """
    by = list(by)
    h = F.xxhash64(F.lit(seed), *key)
    keyed = df.withColumn("_h", h).withColumn("_bucket", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    # One row per group and non-empty bucket: bounded by the bucket count times the few groups.
    w = Window.partitionBy(*by, "_bucket").orderBy("_h", *key)
    numbered = keyed.withColumn("_rank", F.row_number().over(w) - 1)
    out = numbered.join(F.broadcast(offsets), [*by, "_bucket"], "left")
    return out.select(*df.columns, (F.col("_offset") + F.col("_rank")).cast("bigint").alias(name))


def exact_sample(df: DataFrame, key: Sequence[Column], rows: int, seed: int, buckets: int = 1 << 16) -> DataFrame:
    """A random sample of exactly ``rows`` rows (all, if there are fewer), the same however the rows are stored.

    It holds the rows with the smallest hashed ``key``, which must tell rows apart.  Rows are only counted per hash
    range: whole ranges are in or out, and just the one at the limit is ordered.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *key))
    keyed = keyed.withColumn("_bucket", F.shiftright("_h", 64 - (buckets - 1).bit_length()))
    counts = keyed.groupBy("_bucket").count().orderBy("_bucket").collect()  # one row per range
    taken, limit, rest = 0, None, 0
    for bucket, n in counts:
        if taken + n > rows:
            limit, rest = bucket, rows - taken
            break
        taken += n
    if limit is None:
        return df
    at_limit = keyed.where(F.col("_bucket") == limit).orderBy("_h", *key).limit(rest)
    return keyed.where(F.col("_bucket") < limit).unionByName(at_limit).select(*df.columns)
