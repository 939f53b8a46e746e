"""Frequency-thresholded vocabularies: count, rank and look up categorical values.

A vocabulary is a DataFrame ``(feature, value, frequency, id)``.  It is learned
on labelled training rows only; evaluation and prediction rows are encoded with
it unchanged, so they can never leak into the fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab import spec
from clicklab.functions.time import utc_day
from clicklab.operators import joins
from clicklab.operators.ordering import running_totals

VOCAB_COLUMNS = ["feature", "value", "frequency", "id"]


def labelled(df: DataFrame, label: str = spec.LABEL) -> Column:
    """Rows whose label is usable: 0 or 1."""
    return F.coalesce(F.col(label).isin(0, 1), F.lit(False))


def training_rows(df: DataFrame, label: str = spec.LABEL) -> DataFrame:
    """Labelled rows of the train split."""
    return df.where((F.col("split") == "train") & labelled(df, label))


def categorical_values(
    df: DataFrame, columns: Sequence[str] = spec.CATEGORICAL_FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per row and categorical column: ``(feature, value)``, null read as ''."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit("")).alias("value"))
            for c in columns
        ]
    )
    return df.select(*keep, F.inline(pairs))


def vocabulary_candidate(value: Column) -> Column:
    """Values that may enter a vocabulary: not '' and free of line breaks."""
    return (value != "") & ~value.contains("\r") & ~value.contains("\n")


def value_counts(
    df: DataFrame,
    columns: Sequence[str] = spec.CATEGORICAL_FEATURES,
    weight: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """``(feature, value, frequency)`` of every candidate value; one shuffle for all columns.

    Partial aggregation runs before the shuffle, so a value that holds a large
    share of rows costs one row per map task, not one per occurrence.  With
    ``weight``, each row counts as its weight.  ``within`` names further columns to count apart by.
    """
    values = categorical_values(df, columns, keep=[*within, *([weight] if weight else [])]).where(
        vocabulary_candidate(F.col("value"))
    )
    measure = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    return values.groupBy(*within, "feature", "value").agg(measure.alias("frequency"))


def frequent_values(
    examples: DataFrame,
    threshold: int = spec.DEFAULT_THRESHOLD,
    columns: Sequence[str] = spec.CATEGORICAL_FEATURES,
    weight: str | None = None,
) -> DataFrame:
    """Values counted on labelled training rows with frequency >= threshold."""
    counts = value_counts(training_rows(examples), columns, weight)
    return counts.where(F.col("frequency") >= threshold)


def rank_values(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Number values from 0 within each feature: frequency descending, then value descending.

    ``within`` names further columns that keep vocabularies apart.

    String order is Spark's binary (UTF-8 byte) order.  Ranking is distributed: see
    ``running_totals``.
    """
    ones = counts.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(
        ones,
        by=[*within, "feature"],
        order=[F.col("frequency").desc(), F.col("value").desc()],
        sums=["_one"],
        names=["_rank"],
    )
    return ranked.select(*within, "feature", "value", "frequency", (F.col("_rank") - 1).alias("id"))


def fit_vocabulary(
    examples: DataFrame,
    threshold: int = spec.DEFAULT_THRESHOLD,
    columns: Sequence[str] = spec.CATEGORICAL_FEATURES,
    weight: str | None = None,
) -> DataFrame:
    """The vocabulary learned from labelled training rows (each counting as ``weight``, if given)."""
    return rank_values(frequent_values(examples, threshold, columns, weight))


def daily_counts(examples: DataFrame, columns: Sequence[str] = spec.CATEGORICAL_FEATURES) -> DataFrame:
    """``(day, feature, value, frequency)`` of training rows by the UTC day of their event time.

    Days also have a row without feature, so that days without any candidate value are known.  Counts
    of rows that arrive later are added as further rows.
    """
    day = utc_day(F.col("logged_at")).alias("day")
    values = categorical_values(training_rows(examples).withColumn("day", day), columns, keep=["day"])
    known = vocabulary_candidate(F.col("value"))
    values = values.select("day", *[F.when(known, F.col(c)).alias(c) for c in ("feature", "value")])
    return values.groupBy("day", "feature", "value").agg(F.count(F.lit(1)).alias("frequency"))


def rolling_vocabularies(counts: DataFrame, days: int = 7, threshold: int = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """For every day of ``daily_counts``, the vocabulary of the ``days`` days that end with it (``window_end``)."""
    ends = counts.select(F.col("day").alias("window_end")).distinct()
    ends, _ = joins.broadcast_if_small(ends)
    daily = counts.where(F.col("feature").isNotNull()).groupBy("day", "feature", "value").agg(F.sum("frequency").alias("frequency"))
    # Each day's counts, already few, go to every window that holds the day.
    daily = daily.withColumn("window_end", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    summed = daily.join(ends, "window_end").groupBy("window_end", "feature", "value").agg(F.sum("frequency").alias("frequency"))
    return rank_values(summed.where(F.col("frequency") >= threshold), ["window_end"])


def clean_vocabulary(vocab: DataFrame) -> DataFrame:
    """A stored vocabulary reduced to one row per (feature, value)."""
    return vocab.select(*VOCAB_COLUMNS).dropDuplicates(["feature", "value"])


def encode_categoricals(
    df: DataFrame,
    vocab: DataFrame,
    columns: Sequence[str] = spec.CATEGORICAL_FEATURES,
    broadcast_rows: int = joins.BROADCAST_ROWS,
    hot_rows: int = 10_000,
    vocab_rows: int | None = None,
) -> DataFrame:
    """Add ``<column>_id`` for each categorical column: its vocabulary id, or -1.

    Matching is exact.  A vocabulary within ``broadcast_rows`` rows is broadcast,
    so encoding is a map-only stage.  A larger one is split: its ``hot_rows`` most
    frequent values per feature are broadcast, and only the rest go through a
    shuffle join.  Any value left for the shuffle has a frequency no larger than
    that of the hot values, so one popular value cannot overload a task.  Rows that
    cannot match (null, '', or already matched) get a spread-out key that never
    matches.
    """
    _, small = joins.broadcast_if_small(vocab, broadcast_rows, rows=vocab_rows)
    out = df
    for c in columns:
        idc = spec.id_column(c)
        table = vocab.where(F.col("feature") == c)
        if small:
            lookup = F.broadcast(table.select(F.col("value").alias("_v"), F.col("id").alias("_id")))
            out = out.join(lookup, out[c] == lookup["_v"], "left").select(
                *[out[x] for x in out.columns], F.coalesce(lookup["_id"], F.lit(spec.OUT_OF_VOCABULARY)).alias(idc)
            )
            continue
        hot = F.broadcast(
            table.where(F.col("id") < hot_rows).select(F.col("value").alias("_hv"), F.col("id").alias("_hid"))
        )
        cold = table.where(F.col("id") >= hot_rows).select(F.col("value").alias("_cv"), F.col("id").alias("_cid"))
        base_cols = list(out.columns)
        step = out.join(hot, out[c] == hot["_hv"], "left")
        cold_key = F.when(
            step["_hid"].isNull() & F.coalesce(vocabulary_candidate(step[c]), F.lit(False)), step[c]
        ).otherwise(joins.miss_key(step[c], [step[x] for x in base_cols]))
        step = step.withColumn("_ck", cold_key)
        step = step.join(cold, step["_ck"] == cold["_cv"], "left")
        out = step.select(
            *[step[x] for x in base_cols],
            F.coalesce(step["_hid"], step["_cid"], F.lit(spec.OUT_OF_VOCABULARY)).alias(idc),
        )
    return out


def approx_frequent_values(
    examples: DataFrame,
    threshold: int = spec.DEFAULT_THRESHOLD,
    relative_error: float = 0.001,
    columns: Sequence[str] = spec.CATEGORICAL_FEATURES,
) -> DataFrame:
    """Frequent values within an additive error of ``relative_error * N`` in bounded memory.

    Each task keeps at most ``k = ceil(1 / relative_error)`` counters per feature
    (Misra-Gries summaries, merged batch by batch), so task memory and shuffle size
    do not grow with the number of distinct values.  The summaries of all tasks are
    summed.  Each estimate is at most the true count and at least the true count
    minus N / (k + 1) < relative_error * N; values with an estimate >= threshold
    are reported.
    """
    k = int(np.ceil(1.0 / relative_error))
    values = categorical_values(training_rows(examples), columns).where(
        vocabulary_candidate(F.col("value"))
    )

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Self-contained: executors need only numpy and pandas.
        def prune(counts: pd.Series) -> pd.Series:
            # Misra-Gries reduction: subtract the (k+1)-th largest count, keep positives.
            if len(counts) <= k:
                return counts
            cut = np.partition(counts.to_numpy(), len(counts) - (k + 1))[len(counts) - (k + 1)]
            reduced = counts - cut
            return reduced[reduced > 0]

        summary: dict[str, pd.Series] = {}
        for pdf in batches:
            for feature, part in pdf.groupby("feature", sort=False):
                counts = part["value"].value_counts()
                prev = summary.get(feature)
                merged = counts if prev is None else prev.add(counts, fill_value=0)
                summary[feature] = prune(merged)
        for feature, counts in summary.items():
            yield pd.DataFrame(
                {"feature": feature, "value": counts.index.astype(object), "frequency": counts.to_numpy(dtype="int64")}
            )

    partial = values.mapInPandas(summarise, "feature string, value string, frequency long")
    merged = partial.groupBy("feature", "value").agg(F.sum("frequency").alias("frequency"))
    return merged.where(F.col("frequency") >= threshold)


def approx_vocabulary_size(
    examples: DataFrame,
    columns: Sequence[str] = spec.CATEGORICAL_FEATURES,
    relative_sd: float = 0.01,
) -> DataFrame:
    """Estimated distinct non-empty values per categorical column (HyperLogLog++)."""
    values = categorical_values(training_rows(examples), columns).where(F.col("value") != "")
    est = values.groupBy("feature").agg(
        F.approx_count_distinct("value", relative_sd).cast("double").alias("distinct_values")
    )
    features = examples.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return features.join(est, "feature", "left").select(
        "feature", F.coalesce("distinct_values", F.lit(0.0)).alias("distinct_values")
    )
