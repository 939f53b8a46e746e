"""Saving and loading the fitted transform and the model.

A saved transform is a folder with

* ``vocabulary/``: the vocabulary table ``(feature, value, frequency, id)``, parquet;
* ``raw_schema/`` and ``encoded_schema/``: the example schemas as Spark JSON;
* ``params/``: the fitting parameters as JSON.

A saved model adds ``weights/`` ``(block, slot, weight)`` and ``layout/``.  Later
jobs need only these folders, never the training data.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicklab import spec
from clicklab.operators.model import WEIGHT_COLUMNS, FeatureLayout
from clicklab.operators.vocabulary import VOCAB_COLUMNS
from clicklab.sources.json_files import read_json, write_json


def save_transform(
    vocabulary: DataFrame,
    path: str,
    threshold: int,
    examples: spec.ExampleSpec = spec.EXAMPLES,
) -> None:
    """Write the vocabulary, both schemas and the parameters under ``path``."""
    spark = vocabulary.sparkSession
    vocabulary.select(*VOCAB_COLUMNS).write.mode("overwrite").parquet(f"{path}/vocabulary")
    write_json(spark, f"{path}/raw_schema", json.loads(examples.raw_schema().json()))
    write_json(spark, f"{path}/encoded_schema", json.loads(examples.encoded_schema().json()))
    write_json(
        spark,
        f"{path}/params",
        {
            "threshold": threshold,
            "label": examples.label,
            "integers": list(examples.integers),
            "categoricals": list(examples.categoricals),
        },
    )


def load_transform(spark: SparkSession, path: str) -> dict[str, Any]:
    """The saved vocabulary, schemas and parameters."""
    return {
        "vocabulary": spark.read.parquet(f"{path}/vocabulary"),
        "raw_schema": T.StructType.fromJson(read_json(spark, f"{path}/raw_schema")),
        "encoded_schema": T.StructType.fromJson(read_json(spark, f"{path}/encoded_schema")),
        "params": read_json(spark, f"{path}/params"),
    }


def save_model(weights: DataFrame, path: str, layout: FeatureLayout) -> None:
    """Write the weights table and the feature layout under ``path``."""
    spark = weights.sparkSession
    weights.select(*WEIGHT_COLUMNS).write.mode("overwrite").parquet(f"{path}/weights")
    payload = asdict(layout)
    payload["categoricals"] = list(layout.categoricals)
    write_json(spark, f"{path}/layout", payload)


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, FeatureLayout]:
    layout = read_json(spark, f"{path}/layout")
    layout["categoricals"] = tuple(layout["categoricals"])
    return spark.read.parquet(f"{path}/weights"), FeatureLayout(**layout)
