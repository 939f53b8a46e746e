"""The operators applied to stored tables: each function takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklab import session
from clicklab.llm import (
    decontaminate,
    divergence,
    language,
    licenses,
    mixing,
    personal_data,
    secret_scan,
    sharding,
    simhash,
    token_files,
    tokens,
    vectors,
)
from clicklab.llm.work import materialise

#: Bytes of text in one shard at most.
SHARD_BYTES = 64 << 20
#: Tokens of a training sequence.
CONTEXT_TOKENS = 1024
#: Token id that ends each document in the token files.
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(spans: str, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of credentials in every document, to redact or drop them before training."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]
    return found.select(
        "doc_id",
        *[F.size(_of_kinds("secrets", [k])).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_listed(_of_kinds("secrets", base)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def personal_data_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document, to mask it before training."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    ranked = F.transform(
        F.concat("plain", "disguised"),
        lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("rank"), s["start"], s["end"], s["kind"]),
    )
    return found.select(
        "doc_id",
        *[F.size(_of_kinds("plain", [k])).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
        _listed(F.array_sort(ranked)).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label, and the one vector of each group to keep."""
    found = vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def licenses_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, to decide which texts may be used."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    starts = F.transform("base", lambda p: p["start"])
    every = F.concat("base", "notices")

    def labels(places: str | Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels("base").alias("base_labels"),
        labels(every).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform(every, lambda p: p["score"])), F.lit(0.0))).alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents by SimHash, so that one of each can be kept."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item, with the item, so they can be left out of training."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, each shard within a byte limit, for even training input files."""
    sharded = sharding.assign_shards(_table(spark, folder, "documents").select("doc_id", "text"), SHARD_BYTES)
    return sharded.drop("text")


def language_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; the documents marked as held out aren't learned from."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    dictionaries = language.fit_dictionaries(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 1, 2, 3 takes from every document."""
    docs = _table(spark, folder, "documents")
    rows = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size"))
    rows = materialise(rows, "mix-sizes")
    mixed = mixing.with_copies(rows, *mixing.mix(rows))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def tokens_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a training sequence.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = F.coalesce("text", F.lit(""))
    counted = _table(spark, folder, "documents").select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        tokens.token_count(text, tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source is from every other one of its language, and the terms it overuses most.

    Part ``pair`` ranks the other sources by distance, part ``term`` the 50 most overused terms.
    """
    counts = divergence.term_counts(_table(spark, folder, "documents"))
    groups = divergence.group_totals(counts)
    farthest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = divergence.distances(counts, groups).withColumn("rank", F.row_number().over(farthest))
    parts = pairs.withColumn("part", F.lit("pair")).unionByName(
        divergence.overused_terms(counts, groups).withColumn("part", F.lit("term"))
    )
    return parts.select("lang", "source", "part", "item", "value", "rank")


def document_token_places(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written to binary files, and where each document lies in them.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    path = session.new_work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(_table(spark, folder, "documents"), path, tokenizer, END_OF_DOCUMENT)
    return token_files.token_places(spark, path)
