"""Stream sources, sinks and runners shared by the streaming jobs.

Sinks are idempotent per micro-batch: ``foreachBatch`` writes a batch to its own
``epoch=<id>`` folder with overwrite, so a batch that is replayed after a
failure replaces its earlier attempt instead of adding to it.  Plain appends use
the file sink, whose commit log gives the same guarantee.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.utils import AnalysisException


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder.

    The stream source lists a folder; a glob that matches exactly the given name
    lets a single-file table be streamed as well.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet table read as a stream, in the order its files arrive."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` next time."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``path/epoch=<epoch>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(f"{path}/epoch={epoch}")


def read_epochs(spark: SparkSession, path: str, fmt: str = "parquet", empty_schema: str | None = None) -> DataFrame:
    """All micro-batch outputs under ``path``, with their ``epoch`` column."""
    try:
        return spark.read.format(fmt).option("basePath", path).load(path)
    except AnalysisException as error:
        if empty_schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], empty_schema + ", epoch long")


def for_each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so the batch is computed once for several outputs."""

    def run(batch: DataFrame, epoch: int) -> None:
        cached = batch.persist()
        try:
            fn(cached, epoch)
        finally:
            cached.unpersist()

    return run


def latest_by_key(log: DataFrame, keys: list[str], order: str = "epoch") -> DataFrame:
    """The most recent row of each key in an append-only change log."""
    cols = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return latest.select(*keys, "_row.*")
