"""Retraining over time: promote a new model only if it is better, and replay past weeks."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clicklab import session, spec
from clicklab.functions.features import bucketize
from clicklab.functions.time import utc_day
from clicklab.operators import metrics
from clicklab.operators import vocabulary as voc
from clicklab.operators.model import FeatureLayout
from clicklab.plans import common
from clicklab.plans.modeling import fitted_model, score_rows, train_and_save
from clicklab.sources.tables import table_path

QUALITY = ["rows", "log_loss", "auc"]


def use_model(spark: SparkSession, registry: str, vocabulary: str, weights: str) -> None:
    """Make the model stored in these two tables the one in use.

    The registry only grows, and its newest row counts: a run that stops half-way leaves the
    earlier model in use.
    """
    row = spark.range(1).select(
        F.lit(vocabulary).alias("vocabulary"), F.lit(weights).alias("weights"), F.current_timestamp().alias("since")
    )
    row.write.mode("append").parquet(registry)


def model_in_use(spark: SparkSession, registry: str) -> tuple[str, str] | None:
    """Paths of the vocabulary and the weights in use, or None before the first model."""
    try:
        newest = spark.read.parquet(registry).orderBy(F.desc("since")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (newest["vocabulary"], newest["weights"]) if newest else None


def retrain_and_promote_job(
    examples: DataFrame,
    registry: str,
    output: str,
    threshold: int = spec.DEFAULT_THRESHOLD,
    l2: float = spec.DEFAULT_L2,
) -> DataFrame:
    """Train a new model into ``output`` and put it in use if it beats the one in use on the eval rows.

    The lower log loss wins; a tie, or no eval rows, keeps the model in use.  Returns a row for
    each of the two models; without a model in use the new one is put in use unopposed.
    """
    spark = examples.sparkSession
    layout = FeatureLayout()
    before = model_in_use(spark, registry)
    train_and_save(examples, output, layout, threshold, l2)
    models = {"new": (f"{output}/transform/vocabulary", f"{output}/model/weights")}
    if before:
        models["saved"] = before

    held = common.labelled_rows(examples, ("eval",)).select(spec.LABEL, *spec.INT_FEATURES, *spec.CATEGORICAL_FEATURES)
    found = {}
    for name, (vocabulary, weights) in models.items():
        vocab = voc.clean_vocabulary(spark.read.parquet(vocabulary))
        scored = score_rows(held, vocab, spark.read.parquet(weights), layout)
        found[name] = metrics.evaluate_scores(scored).select(*QUALITY).first()

    better = not before or (found["new"]["rows"] > 0 and found["new"]["log_loss"] < found["saved"]["log_loss"])
    if better:
        use_model(spark, registry, *models["new"])
    rows = [(name, *quality, (name == "new") == better) for name, quality in found.items()]
    return spark.createDataFrame(rows, "model string, rows long, log_loss double, auc double, promoted boolean")


def retrain_and_promote_model(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the stored and of a retrained model on the same held-out rows, and which one is in use now."""
    out = session.new_work_dir(spark, "retrain")
    use_model(spark, f"{out}/in_use", table_path(folder, "saved_vocab"), table_path(folder, "saved_weights"))
    return retrain_and_promote_job(common.examples(spark, folder), f"{out}/in_use", f"{out}/new")


def _monday(time: Column) -> Column:
    """The Monday (UTC) of the week that holds a time, whatever the session's time zone."""
    day = utc_day(time)
    return F.date_sub(day, F.weekday(day))


def backtest_weekly_job(
    examples: DataFrame,
    output: str,
    threshold: int = spec.DEFAULT_THRESHOLD,
    l2: float = spec.DEFAULT_L2,
    at_once: int = 4,
) -> DataFrame:
    """For each week, train on all earlier weeks and measure the model on the week itself.

    Every week's model needs the counts of all weeks before it, so the examples are reduced once to
    rows that differ in week, label or features, each with its number of copies, and
    written to ``output/examples``; the fits read only those.  The vocabularies come from the weekly
    counts of each value, in ``output/values``.  ``at_once`` weeks are worked on at the same time.
    """
    spark = examples.sparkSession
    number = spec.INT_FEATURES[0]
    rows = common.with_int_default(common.labelled_rows(examples))
    rows = rows.groupBy(
        _monday(F.col("logged_at")).alias("week"), spec.LABEL, bucketize(F.col(number)).alias("bucket"), *spec.CATEGORICAL_FEATURES
    )
    # Any number of a bucket stands for all of them.
    rows.agg(F.min(number).alias(number), F.count("*").alias("copies")).write.mode("overwrite").parquet(f"{output}/examples")
    counted = spark.read.parquet(f"{output}/examples")
    values = voc.value_counts(counted, weight="copies", within=["week"])
    values.write.mode("overwrite").parquet(f"{output}/values")
    values = spark.read.parquet(f"{output}/values")

    sizes = counted.groupBy("week").agg(F.sum("copies").alias("rows")).orderBy("week").collect()
    layout = FeatureLayout()

    def quality(monday: dt.date) -> Row:
        week = F.lit(monday)
        past = counted.where(F.col("week") < week).withColumn("split", F.lit("train"))
        known = values.where(F.col("week") < week).groupBy("feature", "value").agg(F.sum("frequency").alias("frequency"))
        vocab = voc.rank_values(known.where(F.col("frequency") >= threshold))
        model = fitted_model(past, layout, l2=l2, weight="copies", vocabulary=vocab)
        scored = score_rows(counted.where(F.col("week") == week), *model, layout)
        return metrics.evaluate_scores(scored, weight="copies").select(*QUALITY).first()

    weeks = [r["week"] for r in sizes[1:]]
    with ThreadPoolExecutor(at_once) as pool:
        found = list(pool.map(quality, weeks))
    trained_on = accumulate(r["rows"] for r in sizes)
    results = [(week, rows, *row) for week, rows, row in zip(weeks, trained_on, found)]
    return spark.createDataFrame(results, "week_start date, train_rows long, rows long, log_loss double, auc double")


def backtest_weekly_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality that weekly retraining would have had in each past week."""
    return backtest_weekly_job(common.examples(spark, folder), session.new_work_dir(spark, "backtest"))
