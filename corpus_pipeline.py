"""From raw documents to sharded training text.

Each stage takes (spark, docs, folder of the stored tables) and returns the documents it
keeps, in the columns of the input; the last one adds the shard.  ``run`` writes every stage's
result to the shared checkpoint folder before the next one reads it, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.llm import decontaminate, language, mixing, sharding, simhash
from clicklab.llm.queries import SHARD_BYTES
from clicklab.llm.work import materialise
from clicklab.operators.joins import broadcast_if_small


def _key(docs: DataFrame) -> Column:
    """Tells rows apart by id and text, so null and repeated ids don't tie different texts together."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    keys, _ = broadcast_if_small(materialise(keys.select("doc_id").distinct(), "left-out"))
    return docs.join(keys, _key(docs) == keys["doc_id"], "left_anti")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and longer texts that fit no language of the corpus.

    Without any labelled text there are no languages to fit, and all texts with letters stay.
    """
    found = language.language(F.col("text"), language.fit_dictionaries(docs))
    return docs.filter(~found["rejected"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the same on every run; repeated rows count as duplicates."""
    found = materialise(simhash.near_duplicates(_keyed(docs), words=4, radius=4), "near-duplicates")
    kept = _without(docs, found.filter("doc_id != component_id"))
    repeated = materialise(found.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, _key(kept) == repeated["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).unionByName(once)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return _without(docs, decontaminate.find_leaks(_keyed(docs), benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that the sources' words follow their weights."""
    size = mixing.word_count(F.col("text")).alias("size")
    whole = docs.select(_key(docs).alias("id"), "source", size, F.struct(*docs.columns).alias("doc"))
    plan = mixing.mix(materialise(whole.drop("doc"), "mix-sizes"))
    planned = mixing.with_copies(whole, *plan).filter("copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every document to a shard within the byte limit."""
    return sharding.assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    *first, (_, last) = STAGES
    docs = reduce(lambda kept, stage: materialise(stage[1](spark, kept, folder), "corpus"), first, docs)
    return last(spark, docs, folder)
