"""Vocabulary queries: frequent values, fitted and saved vocabularies, encoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab import session, spec
from clicklab.operators import summaries
from clicklab.operators import vocabulary as voc
from clicklab.plans import common
from clicklab.sources import saved


def frequent_values(spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Categorical values with at least ``threshold`` labelled training rows."""
    return voc.frequent_values(common.examples(spark, folder), threshold)


def fit_and_save_vocabulary(examples: DataFrame, path: str, threshold: int = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Fit the vocabulary, save it with the schemas under ``path`` and return the saved table."""
    vocab = voc.fit_vocabulary(examples, threshold)
    saved.save_transform(vocab, path, threshold)
    return saved.load_transform(examples.sparkSession, path)["vocabulary"]


def fit_vocabulary(spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """The vocabulary of labelled training rows, saved for later jobs and read back."""
    path = session.new_work_dir(spark, "vocabulary")
    return fit_and_save_vocabulary(common.examples(spark, folder), path, threshold)


def encode_categoricals(spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Labelled train and eval rows encoded with the vocabulary fitted on train."""
    df = common.examples(spark, folder)
    vocab = voc.fit_vocabulary(df, threshold)
    rows = common.labelled_rows(df).select(*common.EXAMPLE_OUT[:4], *spec.CATEGORICAL_FEATURES)
    return common.encode(rows, vocab).select(*common.EXAMPLE_OUT)


def encode_with_saved_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every example row, any split, encoded with the saved vocabulary."""
    rows = common.examples(spark, folder).select(*common.EXAMPLE_OUT[:4], *spec.CATEGORICAL_FEATURES)
    return common.encode(rows, common.saved_vocabulary(spark, folder)).select(*common.EXAMPLE_OUT)


def vocabulary_sizes_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size and covered rows per column at thresholds 1, 10, 50, 100 and 1000."""
    return summaries.vocabulary_sizes(common.examples(spark, folder))


def eval_out_of_vocabulary_rates(spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Share of labelled eval rows whose value is outside the training vocabulary."""
    df = common.examples(spark, folder)
    vocab = voc.fit_vocabulary(df, threshold)
    rows = common.labelled_rows(df, ("eval",)).select(*common.EXAMPLE_OUT[:4], *spec.CATEGORICAL_FEATURES)
    return summaries.out_of_vocabulary_rates(common.encode(rows, vocab))


def encode_from_saved(spark: SparkSession, transform_path: str, rows: DataFrame) -> DataFrame:
    """Encode raw rows with a saved transform alone, checking them against its raw schema."""
    t = saved.load_transform(spark, transform_path)
    raw = t["raw_schema"]
    missing = [f.name for f in raw.fields if f.name not in rows.columns]
    if missing:
        raise ValueError(f"rows lack columns of the saved raw schema: {missing}")
    encoded = common.encode(rows, voc.clean_vocabulary(t["vocabulary"]))
    names = [f.name for f in t["encoded_schema"].fields]
    keep = [c for c in encoded.columns if c not in names]
    return encoded.select(*keep, *names)


def save_and_reload_transform(spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Fit and save the transform, then encode labelled eval rows from the saved copy only."""
    path = session.new_work_dir(spark, "transform")
    saved.save_transform(voc.fit_vocabulary(common.examples(spark, folder), threshold), path, threshold)
    eval_rows = common.labelled_rows(common.examples(spark, folder), ("eval",)).select(
        *common.EXAMPLE_OUT[:4], *spec.CATEGORICAL_FEATURES
    )
    return encode_from_saved(spark, path, eval_rows).select(*common.EXAMPLE_OUT)


def approx_frequent_values(
    spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD, relative_error: float = 0.001
) -> DataFrame:
    """Frequent values with counts within ``relative_error`` of the training row count."""
    return voc.approx_frequent_values(common.examples(spark, folder), threshold, relative_error)


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-empty values per categorical column of training rows."""
    return voc.approx_vocabulary_size(common.examples(spark, folder))


def save_daily_counts(examples: DataFrame, path: str) -> None:
    """Add the value counts of these examples, per day, to the saved ones."""
    voc.daily_counts(examples).write.mode("append").parquet(path)


def vocabulary_of_days(
    spark: SparkSession, path: str, first: dt.date, last: dt.date, threshold: int = spec.DEFAULT_THRESHOLD
) -> DataFrame:
    """The vocabulary of the training rows from ``first`` to ``last``, from saved daily counts alone."""
    counts = spark.read.parquet(path).where(F.col("day").between(first, last) & F.col("feature").isNotNull())
    summed = counts.groupBy("feature", "value").agg(F.sum("frequency").alias("frequency"))
    return voc.rank_values(summed.where(F.col("frequency") >= threshold))


def rolling_vocabulary(spark: SparkSession, folder: str, days: int = 7, threshold: int = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """For each day, the vocabulary of the week that ends with it, from saved daily counts."""
    path = session.new_work_dir(spark, "daily-counts")
    save_daily_counts(common.examples(spark, folder), path)
    return voc.rolling_vocabularies(spark.read.parquet(path), days, threshold)
