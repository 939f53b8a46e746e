"""Data summaries used to choose thresholds and check the example tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklab import spec
from clicklab.functions import features as fx
from clicklab.functions.time import utc_day
from clicklab.operators.joins import broadcast_if_small
from clicklab.operators.vocabulary import categorical_values, training_rows, value_counts


def label_balance(examples: DataFrame) -> DataFrame:
    """Per split: all rows, usable labels (0 or 1), rejected labels, clicks and click rate."""
    ok = F.coalesce(F.col(spec.LABEL).isin(0, 1), F.lit(False))
    agg = examples.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(ok.cast("bigint")).alias("labelled_rows"),
        F.sum((~ok).cast("bigint")).alias("rejected_rows"),
        F.sum((ok & (F.col(spec.LABEL) == 1)).cast("bigint")).alias("clicks"),
    )
    return agg.withColumn("label_mean", F.try_divide(F.col("clicks").cast("double"), F.col("labelled_rows")))


def bucket_click_rates(examples: DataFrame, boundaries: int = spec.DEFAULT_BOUNDARIES) -> DataFrame:
    """Per integer bucket of labelled training rows: rows, clicks and click rate."""
    value = F.coalesce(F.col(spec.INT_FEATURES[0]), F.lit(spec.INT_DEFAULT))
    rows = training_rows(examples).select(fx.bucketize(value, boundaries).alias("bucket"), spec.LABEL)
    agg = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.sum(spec.LABEL).alias("clicks"))
    return agg.withColumn("click_rate", F.col("clicks") / F.col("rows"))


def click_rate_by_category(examples: DataFrame, columns: Sequence[str] = spec.CATEGORICAL_FEATURES) -> DataFrame:
    """Per categorical column and exact value ('' for null) of training rows: rows, clicks, rate."""
    values = categorical_values(training_rows(examples), columns, keep=[spec.LABEL])
    agg = values.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(spec.LABEL).alias("clicks")
    )
    return agg.withColumn("click_rate", F.col("clicks") / F.col("rows"))


def vocabulary_sizes(
    examples: DataFrame,
    thresholds: Sequence[int] = (1, 10, 50, 100, 1000),
    columns: Sequence[str] = spec.CATEGORICAL_FEATURES,
) -> DataFrame:
    """Vocabulary size and covered training rows per column at each threshold.

    One count per (feature, value), then one pass over the counts for all thresholds.
    """
    counts = value_counts(training_rows(examples), columns)
    aggs = []
    for t in thresholds:
        keep = F.col("frequency") >= t
        aggs.append(F.sum(keep.cast("bigint")).alias(f"size_{t}"))
        aggs.append(F.sum(F.when(keep, F.col("frequency")).otherwise(0)).alias(f"covered_{t}"))
    wide = counts.groupBy("feature").agg(*aggs)
    spark = examples.sparkSession
    grid = spark.createDataFrame([(c, int(t)) for c in columns for t in thresholds], "feature string, threshold long")
    long_rows = wide.select(
        "feature",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(t).cast("bigint").alias("threshold"),
                        F.col(f"size_{t}").cast("bigint").alias("size"),
                        F.col(f"covered_{t}").cast("bigint").alias("covered_rows"),
                    )
                    for t in thresholds
                ]
            )
        ),
    )
    return grid.join(long_rows, ["feature", "threshold"], "left").select(
        "feature", "threshold",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("covered_rows", F.lit(0)).cast("bigint").alias("covered_rows"),
    )


def out_of_vocabulary_rates(encoded_eval: DataFrame, columns: Sequence[str] = spec.CATEGORICAL_FEATURES) -> DataFrame:
    """Per categorical column: eval rows, rows encoded -1 and their share."""
    aggs = [F.count(F.lit(1)).alias("eval_rows")]
    for c in columns:
        aggs.append(F.sum((F.col(spec.id_column(c)) == spec.OUT_OF_VOCABULARY).cast("bigint")).alias(f"oov_{c}"))
    one = encoded_eval.agg(*aggs)
    rows = one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col("eval_rows").alias("eval_rows"),
                        F.coalesce(F.col(f"oov_{c}"), F.lit(0)).cast("bigint").alias("oov_rows"),
                    )
                    for c in columns
                ]
            )
        )
    )
    return rows.withColumn("oov_share", F.try_divide(F.col("oov_rows").cast("double"), F.col("eval_rows")))


def cross_collisions(slots: DataFrame) -> DataFrame:
    """Cross slots reached by two or more distinct slot pairs: pairs and rows per cross."""
    active = slots.where(F.col("cross").isNotNull())
    per_pair = active.groupBy("cross", "slot_2", "slot_3").agg(F.count(F.lit(1)).alias("_rows"))
    per_cross = per_pair.groupBy("cross").agg(F.count(F.lit(1)).alias("pairs"), F.sum("_rows").alias("rows"))
    return per_cross.where(F.col("pairs") >= 2)


EXAMPLE_CONTENT = ["split", spec.LABEL, spec.INT_FEATURES[0], *spec.CATEGORICAL_FEATURES, "logged_at"]


def duplicate_rows(examples: DataFrame, content: Sequence[str] = EXAMPLE_CONTENT) -> DataFrame:
    """Example rows stored more than once with identical content: the row and its copy count."""
    cols = ["example_id", *content]
    counted = examples.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def id_conflicts(examples: DataFrame, content: Sequence[str] = EXAMPLE_CONTENT) -> DataFrame:
    """Example ids carried by rows of different content: distinct versions and total rows per id.

    Grouping by id and content first keeps a heavily repeated id from being
    counted in one task.
    """
    versions = examples.groupBy("example_id", *content).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = versions.groupBy("example_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_rows").alias("rows")
    )
    return per_id.where(F.col("versions") > 1)


def late_arrivals(deliveries: DataFrame) -> DataFrame:
    """Per UTC event day, the rows delivered after rows with later event times, and their longest delay.

    The latest event time before each delivery needs an order over all deliveries.  It is taken
    from one row per delivery time, first within each minute, then over the minutes of each day, then over the
    days, so that no task orders a whole day.
    """
    latest = deliveries.groupBy("delivered_at").agg(F.max("logged_at").alias("latest"))
    second = F.unix_seconds("delivered_at")
    latest = latest.select("*", F.floor(second / 86_400).alias("_day"), F.floor(second / 60).alias("_minute"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)

    def before(rows: DataFrame, within: list[str], order: str) -> DataFrame:
        """Latest event time of the earlier rows within the same group."""
        latest_before = F.max("latest").over(earlier.partitionBy(*within).orderBy(order))
        return rows.select(*within, order, latest_before.alias(f"_before{order}"))

    minutes = latest.groupBy("_day", "_minute").agg(F.max("latest").alias("latest"))
    days = before(minutes.groupBy("_day").agg(F.max("latest").alias("latest")), [], "_day")
    known = before(latest, ["_day", "_minute"], "delivered_at").join(before(minutes, ["_day"], "_minute"), ["_day", "_minute"])
    known = known.join(days, "_day")
    known = known.select("delivered_at", F.greatest("_beforedelivered_at", "_before_minute", "_before_day").alias("_before"))
    # Few delivery times are looked up for many rows: a large batch then needs no shuffle.
    known, _ = broadcast_if_small(known)
    seconds = (F.unix_micros("_before") - F.unix_micros("logged_at")) / 1_000_000
    late = F.when(F.col("_before") > F.col("logged_at"), seconds)
    return (
        deliveries.join(known, "delivered_at")
        .groupBy(utc_day(F.col("logged_at")).alias("event_day"))
        .agg(
            F.count("*").alias("rows"),
            F.count(late).alias("late_rows"),
            (F.count(late) / F.count("*")).alias("late_share"),
            F.coalesce(F.max(late), F.lit(0.0)).alias("max_delay_seconds"),
        )
    )


def learned_boundaries(
    rows: DataFrame, columns: Sequence[str] = spec.REPORT_INT_COLUMNS, boundaries: int = 4, rank_error: float = 0.0005
) -> DataFrame:
    """``(feature, boundary_no, boundary)``: values that split each column into parts of about equal size.

    Quantiles of all columns come from one scan, as summaries that tasks merge.  The rank of a boundary is
    off by at most ``rank_error`` of the rows.  Columns without values have no boundaries.
    """
    shares = [k / (boundaries + 1) for k in range(1, boundaries + 1)]
    found = rows.agg(*[F.percentile_approx(c, shares, round(1 / rank_error)).alias(c) for c in columns])
    per_column = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("array<bigint>").alias("found")) for c in columns])
    listed = found.select(F.inline(per_column)).select("feature", F.posexplode("found").alias("boundary_no", "boundary"))
    return listed.withColumn("boundary_no", F.col("boundary_no") + 1)
