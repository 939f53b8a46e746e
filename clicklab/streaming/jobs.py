"""Streaming jobs: parse, prepare, expand, count, encode, score and resolve as data arrives.

Each job function takes the source table path, an output folder and a checkpoint
folder, processes everything available and returns the output table as a batch
DataFrame.  Started again with the same folders it resumes from its checkpoint.
The ``(spark, folder)`` forms read the tables under ``folder`` and write under a
fresh folder inside the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab import session, spec
from clicklab.operators import examples as ex
from clicklab.operators import factors, joins, metrics
from clicklab.operators import vocabulary as voc
from clicklab.operators.model import FeatureLayout
from clicklab.plans import common
from clicklab.plans.modeling import SCORE_OUT, score_rows
from clicklab.plans.reports import REPORT_OUT, prepared_from_parsed
from clicklab.sources import example_lines as el
from clicklab.sources import report_lines as rl
from clicklab.sources.tables import table_path
from clicklab.streaming.common import (
    for_each_batch,
    latest_by_key,
    read_epochs,
    read_stream,
    run_available,
    write_epoch,
)

SCANNED = ["file", "line_no", "split", spec.LABEL, spec.INT_FEATURES[0], *spec.CATEGORICAL_FEATURES]
ENCODED = ["file", "line_no", "split", spec.LABEL, spec.INT_FEATURES[0]] + [
    spec.id_column(c) for c in spec.CATEGORICAL_FEATURES
]
QUARANTINE = "file string, line_no long, text string, reason string"


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = session.new_work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


# -- example lines -------------------------------------------------------------------


def scan_example_lines_stream(
    spark: SparkSession, lines_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Typed rows of accepted train/eval lines to ``output/accepted``; rejects to ``output/quarantine``."""
    parsed = el.classify_example_lines(read_stream(spark, lines_path, max_files_per_trigger))

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(df.where(F.col("labelled") & F.col("reason").isNull()).select(*SCANNED), f"{output}/accepted", epoch)
        write_epoch(df.where(F.col("reason").isNotNull()).select("file", "line_no", "text", "reason"), f"{output}/quarantine", epoch)

    run_available(parsed.writeStream.foreachBatch(for_each_batch(batch)), checkpoint)
    return read_epochs(spark, f"{output}/accepted", empty_schema=", ".join(
        ["file string", "line_no long", "split string", "clicked long", "int_feature_1 long",
         "categorical_feature_2 string", "categorical_feature_3 string"])).select(*SCANNED)


def stream_scan_example_lines(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-scan")
    return scan_example_lines_stream(spark, table_path(folder, "example_lines"), out, ckpt)


def incremental_encode_stream(
    spark: SparkSession,
    lines_path: str,
    vocabulary: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Encode arriving train/eval lines with a frozen vocabulary; append to ``output/encoded``."""
    vocab = voc.clean_vocabulary(vocabulary)
    parsed = el.classify_example_lines(read_stream(spark, lines_path, max_files_per_trigger))

    def batch(df: DataFrame, epoch: int) -> None:
        accepted = df.where(F.col("labelled") & F.col("reason").isNull()).select(*SCANNED)
        write_epoch(common.encode(accepted, vocab).select(*ENCODED), f"{output}/encoded", epoch)
        write_epoch(df.where(F.col("reason").isNotNull()).select("file", "line_no", "text", "reason"), f"{output}/quarantine", epoch)

    run_available(parsed.writeStream.foreachBatch(for_each_batch(batch)), checkpoint)
    return read_epochs(spark, f"{output}/encoded", empty_schema=(
        "file string, line_no long, split string, clicked long, int_feature_1 long, "
        "categorical_feature_2_id long, categorical_feature_3_id long")).select(*ENCODED)


def incremental_encode_new_files(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _dirs(spark, "incremental-encode")
    return incremental_encode_stream(
        spark, table_path(folder, "example_lines"), common.saved_vocabulary(spark, folder), out, ckpt
    )


# -- reports -------------------------------------------------------------------------


def prepare_reports_stream(
    spark: SparkSession, lines_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Prepared training-file lines to ``output/files``; problem lines and files to ``output/quarantine``.

    A report file's header (line 1) may arrive before or after its data lines.
    Headers are kept in ``output/headers`` and data lines that arrive before their
    header wait in ``output/pending``, one folder per micro-batch.  A line is
    released once, in the batch where both it and its header have arrived: lines of
    the current batch whose header is known, plus waiting lines whose header came in
    this batch.  Everything is joins against those tables (the header table is
    broadcast when its counted size allows), so a file holding many lines is not
    funnelled into one task.
    """
    lines = read_stream(spark, lines_path, max_files_per_trigger).select("file", "line_no", "text")
    headers_path, pending_path = f"{output}/headers", f"{output}/pending"

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(df.where(F.col("line_no") == 1).select("file", F.col("text").alias("header_text")), headers_path, epoch)
        known = read_epochs(spark, headers_path, empty_schema="file string, header_text string").where(F.col("epoch") <= epoch)
        # A replayed batch may find its own headers already written: keep the first per file.
        first = known.groupBy("file").agg(F.min_by(F.struct("header_text", "epoch"), F.col("epoch")).alias("_h"))
        first = first.select("file", "_h.header_text", F.col("_h.epoch").alias("header_epoch"))
        hdr, _ = joins.broadcast_if_small(first)
        data = df.where(F.col("line_no") >= 2)
        current = data.join(hdr, "file", "left")
        write_epoch(current.where(F.col("header_text").isNull()).select("file", "line_no", "text"), pending_path, epoch)
        waiting = read_epochs(spark, pending_path, empty_schema="file string, line_no long, text string").where(
            F.col("epoch") < epoch
        )
        released_waiting = waiting.join(hdr.where(F.col("header_epoch") == epoch), "file", "inner")
        ready = current.where(F.col("header_text").isNotNull()).select("file", "line_no", "text", "header_text").unionByName(
            released_waiting.select("file", "line_no", "text", "header_text")
        )
        names, usable = rl.header_columns(F.col("header_text"))
        parsed = rl.parse_with_header(ready.withColumn("header", names).withColumn("usable", usable))
        write_epoch(prepared_from_parsed(parsed), f"{output}/files", epoch)
        new_heads = hdr.where(F.col("header_epoch") == epoch)
        bad_files = new_heads.where(~usable).select(
            "file", F.lit(1).cast("bigint").alias("line_no"), F.col("header_text").alias("text"),
            F.lit("missing_required").alias("reason"),
        )
        bad_lines = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "text", "reason")
        write_epoch(bad_files.unionByName(bad_lines), f"{output}/quarantine", epoch)

    run_available(lines.writeStream.foreachBatch(for_each_batch(batch)), checkpoint)
    return read_epochs(spark, f"{output}/files", empty_schema="file string, text string").select("file", "text")


def stream_prepare_reports(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-prepare")
    return prepare_reports_stream(spark, table_path(folder, "report_lines"), out, ckpt)


def expand_reports_stream(
    spark: SparkSession, reports_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Report rows expanded into binary-labelled rows, appended to ``output``."""
    rows = read_stream(spark, reports_path, max_files_per_trigger).select(*REPORT_OUT)
    expanded = ex.expand_conversions(rows)
    run_available(expanded.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output).select(*REPORT_OUT)


def stream_expand_reports(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-expand")
    return expand_reports_stream(spark, table_path(folder, "ad_reports"), out, ckpt)


# -- examples ------------------------------------------------------------------------


def frequent_values_stream(
    spark: SparkSession,
    examples_path: str,
    output: str,
    checkpoint: str,
    threshold: int = spec.DEFAULT_THRESHOLD,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running value counts of labelled training rows; values at or above the threshold are published.

    Counts live in the streaming state store.  Each batch appends the counts that
    changed and reached the threshold; the newest count of each value is current.
    """
    rows = voc.training_rows(read_stream(spark, examples_path, max_files_per_trigger))
    values = voc.categorical_values(rows).where(voc.vocabulary_candidate(F.col("value")))
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("frequency"))

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(df.where(F.col("frequency") >= threshold), f"{output}/published", epoch)

    run_available(counts.writeStream.outputMode("update").foreachBatch(batch), checkpoint)
    log = read_epochs(spark, f"{output}/published", empty_schema="feature string, value string, frequency long")
    return log.groupBy("feature", "value").agg(F.max("frequency").alias("frequency"))


def stream_frequent_values(spark: SparkSession, folder: str, threshold: int = spec.DEFAULT_THRESHOLD) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-frequent")
    return frequent_values_stream(spark, table_path(folder, "ad_examples"), out, ckpt, threshold)


def encode_examples_stream(
    spark: SparkSession,
    examples_path: str,
    vocabulary: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arriving example rows of every split encoded with a static vocabulary, appended to ``output``."""
    rows = read_stream(spark, examples_path, max_files_per_trigger).select(
        *common.EXAMPLE_OUT[:4], *spec.CATEGORICAL_FEATURES
    )
    encoded = common.encode(rows, voc.clean_vocabulary(vocabulary)).select(*common.EXAMPLE_OUT)
    run_available(encoded.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output).select(*common.EXAMPLE_OUT)


def stream_encode_examples(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-encode")
    return encode_examples_stream(spark, table_path(folder, "ad_examples"), common.saved_vocabulary(spark, folder), out, ckpt)


def score_examples_stream(
    spark: SparkSession,
    examples_path: str,
    vocabulary: DataFrame,
    weights: DataFrame,
    output: str,
    checkpoint: str,
    layout: FeatureLayout = FeatureLayout(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arriving prediction (test) rows scored with a static vocabulary and weights table."""
    rows = read_stream(spark, examples_path, max_files_per_trigger).where(F.col("split") == "test")
    rows = rows.select("example_id", spec.INT_FEATURES[0], *spec.CATEGORICAL_FEATURES)
    scored = score_rows(rows, voc.clean_vocabulary(vocabulary), weights, layout).select("example_id", *SCORE_OUT)
    run_available(scored.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output).select("example_id", *SCORE_OUT)


def stream_score_examples(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-score")
    return score_examples_stream(
        spark, table_path(folder, "ad_examples"), common.saved_vocabulary(spark, folder),
        common.saved_weights(spark, folder), out, ckpt,
    )


# -- scores and configs --------------------------------------------------------------


def model_metrics_stream(
    spark: SparkSession, scored_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-model metrics kept current as scored rows arrive.

    The state is one row per model and distinct probability (positive and negative
    counts); each batch recomputes the metrics from it and writes them.
    """
    scored = read_stream(spark, scored_path, max_files_per_trigger).select("model_id", "clicked", "probability")
    counts = metrics.score_counts(scored, by=["model_id"])

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(metrics.metrics_from_counts(df, ["model_id"]), f"{output}/metrics", epoch)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(batch), checkpoint)
    log = read_epochs(spark, f"{output}/metrics")
    last = log.agg(F.max("epoch").alias("_last"))
    return log.join(F.broadcast(last), log["epoch"] == last["_last"]).select("model_id", *metrics.METRIC_COLUMNS)


def stream_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-metrics")
    return model_metrics_stream(spark, table_path(folder, "scored_examples"), out, ckpt)


def config_positions_stream(
    spark: SparkSession, configs_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Factor positions of configs, updated by id as configs arrive.

    State per id: its row count and value.  Each batch appends the new status of
    the ids it touched; an id seen a second time turns ``duplicate_id`` and drops
    out of the current view.
    """
    configs = read_stream(spark, configs_path, max_files_per_trigger).select(
        F.col("id").cast("string").alias("id"), F.col("value").cast("string").alias("value")
    )
    per_id = factors.configs_per_id(configs)

    def batch(df: DataFrame, epoch: int) -> None:
        valid = factors.classify_configs(df)
        resolved = factors.resolve_positions(valid)
        status = valid.select("id", "status").join(resolved, "id", "left")
        write_epoch(status, f"{output}/log", epoch)

    run_available(per_id.writeStream.outputMode("update").foreachBatch(batch), checkpoint)
    log = read_epochs(spark, f"{output}/log")
    current = latest_by_key(log, ["id"])
    return current.where(F.col("status") == "ok").select(
        "id", "integer_positions", "float_positions", "categorical_positions"
    )


def stream_config_factor_positions(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-configs")
    return config_positions_stream(spark, table_path(folder, "experiment_configs"), out, ckpt)
