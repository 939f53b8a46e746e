"""Small JSON values stored through Spark, so they can lie on any storage it reaches."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def write_json(spark: SparkSession, path: str, payload: Any) -> None:
    spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_json(spark: SparkSession, path: str) -> Any:
    row = spark.read.text(path).first()
    if row is None:
        raise FileNotFoundError(path)
    return json.loads(row["value"])
