"""Queries over the labelled example table: defaults, features and summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab import session, spec
from clicklab.functions import features as fx
from clicklab.operators import examples as ex
from clicklab.operators import summaries, user_function
from clicklab.operators.model import FeatureLayout, active_indices
from clicklab.operators.ordering import random_positions
from clicklab.operators.vocabulary import training_rows
from clicklab.plans import common
from clicklab.sources.tables import read_table, table_path, with_row_key

CATS = list(spec.CATEGORICAL_FEATURES)
INT = spec.INT_FEATURES[0]


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Example rows with missing integers as -1 and missing categoricals as ''."""
    df = common.examples(spark, folder).select("example_id", "split", spec.LABEL, INT, *CATS)
    return ex.fill_defaults(df)


def bucketize_integers(spark: SparkSession, folder: str, boundaries: int = spec.DEFAULT_BOUNDARIES) -> DataFrame:
    """The integer feature (default applied) and its bucket, per example row."""
    df = common.with_int_default(common.examples(spark, folder).select("example_id", INT))
    return df.select("example_id", INT, fx.bucketize(F.col(INT), boundaries).alias("bucket"))


def categorical_slots(spark: SparkSession, folder: str, slots: int = spec.DEFAULT_SLOTS) -> DataFrame:
    """Saved-vocabulary ids and their indicator slots, per example row."""
    layout = FeatureLayout(slots=slots)
    df = common.slots_with_saved_vocabulary(spark, folder, layout)
    return df.select("example_id", *[spec.id_column(c) for c in CATS], "slot_2", "slot_3")


def cross_features(
    spark: SparkSession, folder: str, slots: int = spec.DEFAULT_SLOTS, cross_buckets: int = spec.DEFAULT_CROSS_BUCKETS
) -> DataFrame:
    """Categorical slots and their hashed cross, per example row."""
    layout = FeatureLayout(slots=slots, cross_buckets=cross_buckets, use_crosses=True)
    df = common.slots_with_saved_vocabulary(spark, folder, layout)
    return df.select("example_id", "slot_2", "slot_3", "cross")


def assemble_features(
    spark: SparkSession,
    folder: str,
    use_crosses: bool = False,
    slots: int = spec.DEFAULT_SLOTS,
    cross_buckets: int = spec.DEFAULT_CROSS_BUCKETS,
) -> DataFrame:
    """Sparse active feature indices and the feature width, per example row."""
    layout = FeatureLayout(slots=slots, cross_buckets=cross_buckets, use_crosses=use_crosses)
    df = active_indices(common.slots_with_saved_vocabulary(spark, folder, layout), layout)
    return df.select("example_id", "active_indices", "width")


def cross_slot_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Cross slots shared by several distinct slot pairs."""
    layout = FeatureLayout(use_crosses=True)
    df = common.slots_with_saved_vocabulary(spark, folder, layout)
    return summaries.cross_collisions(df.select("slot_2", "slot_3", "cross"))


def label_balance_by_split(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.label_balance(common.examples(spark, folder).select("split", spec.LABEL))


def bucket_click_rates(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.bucket_click_rates(common.examples(spark, folder).select("split", spec.LABEL, INT))


def click_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.click_rate_by_category(common.examples(spark, folder).select("split", spec.LABEL, *CATS))


def shuffle_examples(spark: SparkSession, folder: str, seed: int = 20260302) -> DataFrame:
    """All example rows in a seeded random order, with their 0-based position.

    Each stored row is keyed by its file and row index, so exact copies are
    placed independently and the order does not depend on the cluster layout.
    """
    df = with_row_key(spark.read.parquet(table_path(folder, "ad_examples")))
    cols = ["example_id", "split", spec.LABEL, INT, *CATS, "logged_at"]
    positioned = random_positions(
        df.select(*cols, "_row_file", "_row_index"), [F.col("_row_file"), F.col("_row_index")], seed
    )
    return positioned.select(*cols, "position")


def duplicate_example_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Example rows delivered more than once (identical in every column), with their copy count."""
    return summaries.duplicate_rows(common.examples(spark, folder))


def example_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Example ids reused by rows of different content, with versions and rows per id."""
    return summaries.id_conflicts(common.examples(spark, folder))


def late_arrival_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share and longest delay of late example rows per event day, to size streaming watermarks."""
    return summaries.late_arrivals(read_table(spark, folder, "example_deliveries"))


def scaled_features(columns: Mapping[str, Column], statistics: user_function.Statistics) -> dict[str, Column]:
    """The integer feature as z-score and on a scale of the training range, and both vocabulary ids."""
    x = columns[INT]
    low, high = statistics.minimum(INT), statistics.maximum(INT)
    z_score = (x - statistics.mean(INT)).cast("double") / statistics.deviation(INT)
    min_max = (x - low).cast("double") / (high - low).cast("double")
    return {
        "z_score": F.when(low == high, F.lit(0.0)).otherwise(z_score),
        "min_max": F.when(low == high, F.lit(0.0)).otherwise(min_max),
        **{spec.id_column(c): statistics.vocabulary_id(c) for c in CATS},
    }


def preprocess_with_user_function(
    spark: SparkSession, folder: str, function: user_function.UserFunction = scaled_features
) -> DataFrame:
    """Labelled train and eval rows prepared by a user's function, with statistics of the train rows.

    The statistics are saved, and the rows prepared from the saved copy, as a later job would.
    """
    rows = ex.fill_defaults(common.labelled_rows(common.examples(spark, folder)))
    path = session.new_work_dir(spark, "user-function")
    user_function.fit(function, training_rows(rows)).save(path)
    return user_function.load(spark, path, function).apply(rows, ["example_id", "split", spec.LABEL])
