"""Preprocessing, training and scoring of wide example files with any number of integer and categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab import session, spec
from clicklab.operators import metrics
from clicklab.operators import vocabulary as voc
from clicklab.operators.ordering import random_positions
from clicklab.operators.wide_model import WideFeatures, score_wide, train_wide_weights
from clicklab.plans import common
from clicklab.sources import saved
from clicklab.sources.tables import table_path
from clicklab.sources.wide_lines import classify_typed_lines


def column_layout(integers: int, categoricals: int) -> spec.ExampleSpec:
    """Label, then integer columns, then categorical columns, numbered through from 1."""
    return spec.ExampleSpec(
        integers=tuple(f"int_feature_{i}" for i in range(1, integers + 1)),
        categoricals=tuple(f"categorical_feature_{i}" for i in range(integers + 1, integers + categoricals + 1)),
    )


def preprocess_wide_job(
    spark: SparkSession,
    line_paths: Sequence[str],
    output: str,
    columns: spec.ExampleSpec,
    threshold: int = spec.DEFAULT_THRESHOLD,
    eval_every: int = 11,
    seed: int = 20260302,
) -> DataFrame:
    """Parse wide lines, fit a vocabulary for each categorical column on the train lines, encode and shuffle.

    Lines whose number is divisible by ``eval_every`` are eval, all others train.  Writes under
    ``output``: ``quarantine`` (rejected lines with reasons), ``transform`` (vocabularies and
    schemas) and ``encoded`` (a folder for each split).  Returns the encoded rows.
    """
    classify_typed_lines(spark.read.parquet(*line_paths), columns).write.mode("overwrite").parquet(f"{output}/parsed")
    parsed = spark.read.parquet(f"{output}/parsed")
    rejected = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "text", "reason")
    rejected.write.mode("overwrite").parquet(f"{output}/quarantine")

    split = F.when(F.col("line_no") % eval_every == 0, "eval").otherwise("train")
    rows = parsed.where(F.col("reason").isNull()).drop("text", "reason").withColumn("split", split)
    counts = voc.value_counts(rows.where(F.col("split") == "train"), columns.categoricals)
    vocabulary = voc.rank_values(counts.where(F.col("frequency") >= threshold))
    saved.save_transform(vocabulary, f"{output}/transform", threshold, columns)

    vocabulary = saved.load_transform(spark, f"{output}/transform")["vocabulary"]
    ids = [spec.id_column(c) for c in columns.categoricals]
    # Numbered before encoding, so that counting reads the keys alone.
    shuffled = random_positions(rows, [F.col("file"), F.col("line_no")], seed, by=["split"])
    encoded = voc.encode_categoricals(shuffled, vocabulary, columns.categoricals)
    encoded = encoded.select("file", "line_no", "split", columns.label, *columns.integers, *ids, "position")
    encoded.write.mode("overwrite").partitionBy("split").parquet(f"{output}/encoded")
    return spark.read.parquet(f"{output}/encoded")


def preprocess_wide_files(
    spark: SparkSession, folder: str, integers: int = 13, categoricals: int = 26, threshold: int = spec.DEFAULT_THRESHOLD
) -> DataFrame:
    """Encoded rows of the wide files, with their integers and vocabulary ids as arrays."""
    columns = column_layout(integers, categoricals)
    out = session.new_work_dir(spark, "preprocess-wide")
    encoded = preprocess_wide_job(spark, [table_path(folder, "wide_lines")], out, columns, threshold)
    return encoded.select(
        "file", "line_no", "split", columns.label,
        F.array(*columns.integers).alias("integers"),
        F.array(*map(spec.id_column, columns.categoricals)).alias("category_ids"),
    )


def _saved_columns(params: dict) -> spec.ExampleSpec:
    return spec.ExampleSpec(params["label"], tuple(params["integers"]), tuple(params["categoricals"]))


def train_wide_job(
    spark: SparkSession,
    preprocessed: str,
    output: str,
    crosses: Sequence[Sequence[int]] = (),
    l2: float = spec.DEFAULT_L2,
) -> DataFrame:
    """Fit the model on the encoded train rows of a ``preprocess_wide_job`` folder; evaluate it on its eval rows.

    ``crosses`` are tuples of feature numbers (see ``clicklab.operators.wide_model``).  Writes
    ``output/weights``, ``output/crosses``, ``output/metrics`` and a copy of the transform, so that
    ``output`` alone can score raw lines.  Returns the saved weights.
    """
    transform = saved.load_transform(spark, f"{preprocessed}/transform")
    params = transform["params"]
    columns = _saved_columns(params)
    features = WideFeatures(columns.integers, columns.categoricals, tuple(map(tuple, crosses)))
    saved.save_transform(transform["vocabulary"], f"{output}/transform", params["threshold"], columns)
    saved.write_json(spark, f"{output}/crosses", features.crosses)

    encoded = spark.read.parquet(f"{preprocessed}/encoded")
    train_wide_weights(common.labelled_rows(encoded, ("train",)), features, l2).write.mode("overwrite").parquet(f"{output}/weights")
    weights = spark.read.parquet(f"{output}/weights")
    scored = score_wide(common.labelled_rows(encoded, ("eval",)), weights, features, [columns.label])
    metrics.evaluate_scores(scored).write.mode("overwrite").parquet(f"{output}/metrics")
    return weights


def score_wide_lines(lines: DataFrame, model: str) -> DataFrame:
    """Raw wide lines (file, line_no, text) scored with a ``train_wide_job`` folder; rejected lines are left out."""
    spark = lines.sparkSession
    transform = saved.load_transform(spark, f"{model}/transform")
    params = transform["params"]
    columns = _saved_columns(params)
    features = WideFeatures(columns.integers, columns.categoricals, tuple(map(tuple, saved.read_json(spark, f"{model}/crosses"))))
    rows = classify_typed_lines(lines, columns).where(F.col("reason").isNull())
    encoded = voc.encode_categoricals(rows, transform["vocabulary"], columns.categoricals)
    return score_wide(encoded, spark.read.parquet(f"{model}/weights"), features, ["file", "line_no"])


def train_wide_model(
    spark: SparkSession,
    folder: str,
    crosses: Sequence[Sequence[int]] = ((14, 15), (1, 40)),
    threshold: int = spec.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Weights of the model on all columns of the wide files and the given crosses."""
    encoded = session.new_work_dir(spark, "preprocess-wide")
    preprocess_wide_job(spark, [table_path(folder, "wide_lines")], encoded, column_layout(13, 26), threshold)
    return train_wide_job(spark, encoded, session.new_work_dir(spark, "model-wide"), crosses)
