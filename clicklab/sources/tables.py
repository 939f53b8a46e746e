"""Reading the parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A parquet table stored as ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(table_path(folder, name))


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``_row_file`` and ``_row_index``: a stable unique key of each stored row.

    Taken from the parquet scan's file metadata, so it does not depend on how the
    files are split into tasks.  ``df`` must come straight from a parquet read.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_row_file"), F.col("_metadata.row_index").alias("_row_index"))
