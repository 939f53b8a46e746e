"""Model queries and jobs: train, evaluate, tune and score the click model."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab import session, spec
from clicklab.operators import metrics
from clicklab.operators import vocabulary as voc
from clicklab.operators.model import (
    BUCKET,
    FeatureLayout,
    score,
    slot_columns,
    slot_name,
    train_weights,
    train_weights_path,
    weights_by_step,
)
from clicklab.operators.ordering import exact_sample
from clicklab.plans import common, preprocess
from clicklab.plans.reports import DEFAULT_CUTOFF, conversion_examples, conversion_vocabulary, reports
from clicklab.sources import example_lines as el
from clicklab.sources import saved
from clicklab.sources.tables import read_table, table_path, with_row_key

SCORE_OUT = ["logit", "probability", "predicted_class"]


def fitted_model(
    examples: DataFrame,
    layout: FeatureLayout,
    threshold: int = spec.DEFAULT_THRESHOLD,
    l2: float = spec.DEFAULT_L2,
    weight: str | None = None,
    vocabulary: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(vocabulary, weights) fitted on the labelled training rows of ``examples``.

    With ``weight``, each row counts as that many rows in the counts and the loss.  A given
    ``vocabulary`` is used as it is.
    """
    vocab = vocabulary or voc.fit_vocabulary(examples, threshold, weight=weight)
    train = common.encode(voc.training_rows(examples), vocab)
    return vocab, train_weights(slot_columns(train, layout), layout, l2, weight=weight)


def train_and_save(
    examples: DataFrame,
    output: str,
    layout: FeatureLayout,
    threshold: int = spec.DEFAULT_THRESHOLD,
    l2: float = spec.DEFAULT_L2,
    weight: str | None = None,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Fit, save transform and model under ``output``, and return the saved weights."""
    vocab, weights = fitted_model(examples, layout, threshold, l2, weight, vocabulary)
    saved.save_transform(vocab, f"{output}/transform", threshold)
    saved.save_model(weights, f"{output}/model", layout)
    return saved.load_model(examples.sparkSession, f"{output}/model")[0]


def train_classifier(
    spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD, l2: float = spec.DEFAULT_L2
) -> DataFrame:
    """Weights of the L2 logistic model on bucket and categorical indicators."""
    out = session.new_work_dir(spark, "model")
    return train_and_save(common.examples(spark, folder), out, FeatureLayout(), threshold, l2)


def train_classifier_with_crosses(
    spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD, l2: float = spec.DEFAULT_L2
) -> DataFrame:
    """Weights of the L2 logistic model with the hashed categorical cross added."""
    out = session.new_work_dir(spark, "model-cross")
    return train_and_save(common.examples(spark, folder), out, FeatureLayout(use_crosses=True), threshold, l2)


def evaluate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out metrics of each model from its scored rows."""
    scored = read_table(spark, folder, "scored_examples").select("model_id", "clicked", "probability")
    return metrics.evaluate_scores(scored, by=["model_id"])


def metric_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out log loss and AUC of each model with 95% confidence intervals, to tell models from chance."""
    return metrics.metric_intervals(read_table(spark, folder, "scored_examples"), ["model_id"])


def calibration_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and probability decile: rows, mean predicted probability, observed click rate."""
    scored = read_table(spark, folder, "scored_examples").select("model_id", "clicked", "probability")
    return metrics.calibration(scored, by=["model_id"])


def score_rows(rows: DataFrame, vocabulary: DataFrame, weights: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Raw rows scored with a vocabulary and a weights table."""
    return score(slot_columns(common.encode(rows, vocabulary), layout), weights, layout)


def score_raw(spark: SparkSession, folder: str, use_crosses: bool = False) -> DataFrame:
    """Prediction (test) rows scored with the saved vocabulary and saved weights."""
    rows = common.examples(spark, folder).where(F.col("split") == "test")
    rows = rows.select("example_id", spec.INT_FEATURES[0], *spec.CATEGORICAL_FEATURES)
    layout = FeatureLayout(use_crosses=use_crosses)
    scored = score_rows(rows, common.saved_vocabulary(spark, folder), common.saved_weights(spark, folder), layout)
    return scored.select("example_id", *SCORE_OUT)


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the saved model on labelled eval rows."""
    rows = common.labelled_rows(common.examples(spark, folder), ("eval",))
    rows = rows.select(spec.LABEL, spec.INT_FEATURES[0], *spec.CATEGORICAL_FEATURES)
    scored = score_rows(rows, common.saved_vocabulary(spark, folder), common.saved_weights(spark, folder), FeatureLayout())
    return metrics.evaluate_scores(scored)


def evaluate_on_sample(spark: SparkSession, folder: str, rows: int = 300_000, seed: int = 20260302) -> DataFrame:
    """Metrics of the saved model on a random sample of the labelled eval rows, for quick checks of large sets."""
    stored = with_row_key(common.examples(spark, folder))
    held = common.labelled_rows(stored, ("eval",))
    sample = exact_sample(held, [F.col("_row_file"), F.col("_row_index")], rows, seed)
    sample = sample.select(spec.LABEL, spec.INT_FEATURES[0], *spec.CATEGORICAL_FEATURES)
    scored = score_rows(sample, common.saved_vocabulary(spark, folder), common.saved_weights(spark, folder), FeatureLayout())
    return metrics.evaluate_scores(scored)


def tune_l2_strength(
    spark: SparkSession,
    folder: str,
    strengths: Sequence[float] = (10, 60, 300),
    threshold: int = spec.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Held-out log loss and AUC of the model trained at each L2 strength."""
    examples = common.examples(spark, folder)
    layout = FeatureLayout()
    vocab = voc.fit_vocabulary(examples, threshold)
    rows = common.labelled_rows(examples).select("split", spec.LABEL, spec.INT_FEATURES[0], *spec.CATEGORICAL_FEATURES)
    # Rows with equal features count together: the fits and all models' scores need only the distinct ones.
    slots = [BUCKET, *map(slot_name, layout.categoricals)]
    counted = slot_columns(common.encode(rows, vocab), layout).groupBy("split", spec.LABEL, *slots)
    counted = counted.agg(F.count("*").alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    train, held = (counted.where(F.col("split") == split) for split in ("train", "eval"))
    models = enumerate(train_weights_path(train, layout, list(strengths), weight="rows"))
    scored = [
        score(held, weights, layout).select(F.lit(i).alias("model"), spec.LABEL, "probability", "rows") for i, weights in models
    ]
    quality = metrics.evaluate_scores(reduce(DataFrame.unionByName, scored), ["model"], weight="rows")
    found = {m["model"]: (m["log_loss"], m["auc"]) for m in quality.collect()}
    counted.unpersist()
    # Without held-out rows no model has metrics.
    results = [(int(l2), *found.get(i, (None, None))) for i, l2 in enumerate(strengths)]
    return spark.createDataFrame(results, "l2 long, log_loss double, auc double")


def training_convergence(
    spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD, l2: float = spec.DEFAULT_L2
) -> DataFrame:
    """Held-out log loss and AUC after each Newton step, to show how many steps a fit needs."""
    examples = common.examples(spark, folder)
    layout = FeatureLayout()
    vocab = voc.fit_vocabulary(examples, threshold)
    train = slot_columns(common.encode(voc.training_rows(examples), vocab), layout)
    held = slot_columns(common.encode(common.labelled_rows(examples, ("eval",)), vocab), layout)
    # Rows with equal features get equal scores: count them once, score the few that are left.
    slots = [BUCKET, *map(slot_name, layout.categoricals)]
    held = held.groupBy(spec.LABEL, *slots).agg(F.count("*").alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    for step, weights in enumerate(weights_by_step(train, layout, l2), 1):
        found = metrics.evaluate_scores(score(held, weights, layout), weight="rows").first()
        results.append((step, found["log_loss"], found["auc"]))
    held.unpersist()
    return spark.createDataFrame(results, "step int, log_loss double, auc double")


def train_from_encoded_job(
    spark: SparkSession,
    preprocessed: str,
    output: str,
    l2: float = spec.DEFAULT_L2,
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Fit the model on the encoded train files of a ``preprocess_job`` folder; evaluate it on its eval files.

    Writes ``output/model``, ``output/metrics`` and, so that ``output`` alone can score raw
    rows, a copy of the saved transform.  Returns the saved weights.
    """

    def rows(split: str) -> DataFrame:
        return slot_columns(common.labelled_rows(preprocess.read_encoded(spark, preprocessed, split), (split,)), layout)

    saved.save_model(train_weights(rows("train"), layout, l2), f"{output}/model", layout)
    transform = saved.load_transform(spark, f"{preprocessed}/transform")
    saved.save_transform(transform["vocabulary"], f"{output}/transform", transform["params"]["threshold"])
    weights = saved.load_model(spark, f"{output}/model")[0]
    metrics.evaluate_scores(score(rows("eval"), weights, layout)).write.mode("overwrite").parquet(f"{output}/metrics")
    return weights


def train_from_encoded_files(spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Weights of the model trained on the files that preprocessing wrote."""
    encoded = session.new_work_dir(spark, "preprocess-train")
    preprocess.preprocess_job(spark, [table_path(folder, "example_lines")], encoded, threshold)
    return train_from_encoded_job(spark, encoded, session.new_work_dir(spark, "model-encoded"))


def train_and_evaluate_job(
    examples: DataFrame,
    output: str,
    threshold: int = spec.DEFAULT_THRESHOLD,
    l2: float = spec.DEFAULT_L2,
    layout: FeatureLayout = FeatureLayout(),
    weight: str | None = None,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Fit vocabulary (unless given) and model on labelled train rows, evaluate on labelled eval rows.

    Writes ``output/transform``, ``output/model`` and ``output/metrics``; returns the
    metrics read back.  With ``weight``, rows count as that many rows throughout.
    """
    spark = examples.sparkSession
    weights = train_and_save(examples, output, layout, threshold, l2, weight, vocabulary)
    vocab = saved.load_transform(spark, f"{output}/transform")["vocabulary"]
    held = common.labelled_rows(examples, ("eval",)).select(
        spec.LABEL, spec.INT_FEATURES[0], *spec.CATEGORICAL_FEATURES, *([weight] if weight else [])
    )
    result = metrics.evaluate_scores(score_rows(held, vocab, weights, layout), weight=weight)
    result.write.mode("overwrite").parquet(f"{output}/metrics")
    return spark.read.parquet(f"{output}/metrics").select(*metrics.METRIC_COLUMNS)


def train_and_evaluate(spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD) -> DataFrame:
    return train_and_evaluate_job(common.examples(spark, folder), session.new_work_dir(spark, "train"), threshold)


def train_conversion_model_job(
    reports_df: DataFrame,
    output: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    threshold: int = spec.DEFAULT_THRESHOLD,
    l2: float = spec.DEFAULT_L2,
    weighted: bool = True,
) -> DataFrame:
    """Train and evaluate the conversion model on examples expanded from reports.

    With ``weighted``, conversion counts are carried as row weights; without it, as
    copies.  The fitted model and the metrics are the same.
    """
    examples = conversion_examples(reports_df, cutoff, weighted)
    weight = "weight" if weighted else None
    vocab = conversion_vocabulary(examples, threshold, weight=weight)
    return train_and_evaluate_job(examples, output, threshold, l2, weight=weight, vocabulary=vocab)


def train_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    return train_conversion_model_job(reports(spark, folder), session.new_work_dir(spark, "conversion-model"))


def batch_score_job(
    spark: SparkSession,
    line_paths: Sequence[str],
    vocabulary_path: str,
    weights_path: str,
    output: str,
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Score prediction lines of test.tsv files with a stored vocabulary and weights table.

    Writes ``output/scores`` and ``output/quarantine`` (rejected lines with reasons);
    returns the scores read back.
    """
    lines = spark.read.parquet(*line_paths)
    parsed = el.classify_example_lines(lines, el.UNLABELLED_FILES).persist(StorageLevel.MEMORY_AND_DISK)
    rows = parsed.where(F.col("reason").isNull()).select("file", "line_no", spec.INT_FEATURES[0], *spec.CATEGORICAL_FEATURES)
    vocab = voc.clean_vocabulary(spark.read.parquet(vocabulary_path))
    weights = spark.read.parquet(weights_path)
    scored = score_rows(rows, vocab, weights, layout).select("file", "line_no", *SCORE_OUT)
    scored.write.mode("overwrite").parquet(f"{output}/scores")
    parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "text", "reason").write.mode("overwrite").parquet(
        f"{output}/quarantine"
    )
    parsed.unpersist()
    return spark.read.parquet(f"{output}/scores")


def batch_score_test_files(spark: SparkSession, folder: str) -> DataFrame:
    return batch_score_job(
        spark,
        [table_path(folder, "example_lines")],
        table_path(folder, "saved_vocab"),
        table_path(folder, "saved_weights"),
        session.new_work_dir(spark, "scores"),
    )
