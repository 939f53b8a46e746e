"""Shared steps of the query plans: reading tables and encoding examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab import spec
from clicklab.operators import vocabulary as voc
from clicklab.operators.model import FeatureLayout, slot_columns
from clicklab.sources.tables import read_table

EXAMPLE_OUT = ["example_id", "split", spec.LABEL, spec.INT_FEATURES[0]] + [
    spec.id_column(c) for c in spec.CATEGORICAL_FEATURES
]


def examples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_examples")


def saved_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return voc.clean_vocabulary(read_table(spark, folder, "saved_vocab"))


def saved_weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_weights")


def with_int_default(df: DataFrame) -> DataFrame:
    c = spec.INT_FEATURES[0]
    return df.withColumn(c, F.coalesce(F.col(c), F.lit(spec.INT_DEFAULT).cast("bigint")))


def encode(df: DataFrame, vocabulary: DataFrame, vocab_rows: int | None = None) -> DataFrame:
    """Integer default applied and each categorical replaced by ``<name>_id``."""
    enc = voc.encode_categoricals(with_int_default(df), vocabulary, vocab_rows=vocab_rows)
    return enc.drop(*spec.CATEGORICAL_FEATURES)


def labelled_rows(df: DataFrame, splits: tuple[str, ...] = ("train", "eval")) -> DataFrame:
    """Rows of the given splits whose label is 0 or 1."""
    return df.where(F.col("split").isin(*splits) & F.coalesce(F.col(spec.LABEL).isin(0, 1), F.lit(False)))


def slots_with_saved_vocabulary(spark: SparkSession, folder: str, layout: FeatureLayout) -> DataFrame:
    """Every example row encoded with the saved vocabulary, with slot columns."""
    return slot_columns(encode(examples(spark, folder), saved_vocabulary(spark, folder)), layout)
