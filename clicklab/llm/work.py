"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicklab import session


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the shared checkpoint storage and read it back.

    Later steps then neither recompute what led to it nor depend on executor disks.
    """
    path = session.new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
