"""Queries over raw text line tables: example, report and wide files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab import session, spec
from clicklab.sources import example_lines as el
from clicklab.sources import report_lines as rl
from clicklab.sources import text_files, wide_lines
from clicklab.sources.tables import read_table

CATS = list(spec.CATEGORICAL_FEATURES)
INT = spec.INT_FEATURES[0]


def scan_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted labelled lines of train.tsv and eval.tsv files as typed rows."""
    return el.scan_examples(read_table(spark, folder, "example_lines"))


def scan_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted prediction lines of test.tsv files as typed rows."""
    return el.scan_unlabelled(read_table(spark, folder, "example_lines"))


def quarantine_bad_example_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected example line with the first reason it fails."""
    return el.rejected_example_lines(read_table(spark, folder, "example_lines"))


def scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted report data lines as typed report rows."""
    return rl.scan_report(read_table(spark, folder, "report_lines"))


def quarantine_bad_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report files missing a required column and report lines that fail parsing."""
    return rl.rejected_report_lines(read_table(spark, folder, "report_lines"))


def example_tsv_lines(examples: DataFrame) -> DataFrame:
    """Example rows as ``(file, text)`` TSV lines, one file per split; test lines omit the label."""
    fields = [F.col(spec.LABEL).cast("string"), F.col(INT).cast("string"), *[F.col(c) for c in CATS]]
    labelled = text_files.format_tsv(fields)
    unlabelled = text_files.format_tsv(fields[1:])
    return examples.select(
        F.concat(F.col("split"), F.lit(".tsv")).alias("file"),
        F.when(F.col("split") == "test", unlabelled).otherwise(labelled).alias("text"),
    )


def read_example_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read back files written by ``write_example_tsv`` as ``(file, text)`` lines."""
    fields = text_files.read_tsv_fields(spark, path, 4)
    cols = [F.col(f"f{i}") for i in range(4)]
    return fields.select(
        "file",
        F.when(F.col("file") == "test.tsv", text_files.format_tsv(cols[:3]))
        .otherwise(text_files.format_tsv(cols))
        .alias("text"),
    )


def write_example_tsv(examples: DataFrame, path: str) -> None:
    """Write example rows as headerless TSV files, one per split."""
    text_files.write_lines(example_tsv_lines(examples), path)


def write_examples_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the example table as TSV files per split and return the lines read back."""
    path = session.new_work_dir(spark, "examples-tsv")
    write_example_tsv(read_table(spark, folder, "ad_examples"), path)
    return read_example_tsv(spark, path)


def write_wide_copy(lines: DataFrame, path: str, width: int = wide_lines.DEFAULT_WIDTH) -> DataFrame:
    """Write kept wide lines as headerless TSV files under ``path/lines`` and over-wide
    lines to ``path/quarantine``; return the kept lines."""
    kept = wide_lines.rewrite_wide(lines, width)
    text_files.write_lines(kept, f"{path}/lines")
    wide_lines.over_wide_lines(lines, width).write.mode("overwrite").parquet(f"{path}/quarantine")
    return kept


def rewrite_wide_tsv(spark: SparkSession, folder: str, width: int = wide_lines.DEFAULT_WIDTH) -> DataFrame:
    """Wide lines copied as text, padded to ``width`` fields; over-wide lines quarantined."""
    lines = read_table(spark, folder, "wide_lines")
    write_wide_copy(lines, session.new_work_dir(spark, "wide-tsv"), width)
    return wide_lines.rewrite_wide(lines, width)


def quarantine_over_wide_lines(spark: SparkSession, folder: str, width: int = wide_lines.DEFAULT_WIDTH) -> DataFrame:
    """Wide lines with more than ``width`` fields, which the wide copies leave out."""
    return wide_lines.over_wide_lines(read_table(spark, folder, "wide_lines"), width)


def select_wide_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Wide lines cut to the label, first integer and first two categorical fields."""
    return wide_lines.select_wide(read_table(spark, folder, "wide_lines"))


def wide_to_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Wide lines parsed into typed labelled examples."""
    return wide_lines.wide_to_examples(read_table(spark, folder, "wide_lines"))


def quarantine_bad_wide_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Wide lines that can't be used as labelled examples, with the first reason."""
    return wide_lines.rejected_wide_examples(read_table(spark, folder, "wide_lines"))
