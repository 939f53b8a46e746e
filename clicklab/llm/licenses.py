"""Licence notices in text, found by rare words and their relative positions.

A template is the wording of a notice with a key phrase that must stand in it word for word.
Its index lists each word with its position.  Of a document's licence words only those that
are rarest over the whole corpus (highest inverse document frequency) are looked up; each
hit says where the template would start.  At such a start the key phrase is verified, and the
other words count towards a score by their rarity.

All work is done by DataFrame functions, in the row of each document: texts are never
shuffled.  A-Z count as a-z; null texts count as empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """The words of a notice; ``key`` (all of them by default) must match exactly."""

    label: str
    text: str
    key: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_positions(self) -> range:
        key = (self.key or self.text).split()
        return next(range(i, i + len(key)) for i in range(len(self.words)) if self.words[i : i + len(key)] == key)


BASE_TEMPLATES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
NOTICE_TEMPLATES = (
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("cc-by", "creative commons attribution"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        key="permission is hereby granted free of charge",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        key="redistribution and use in source and binary forms",
    ),
)


def words_of(text: Column) -> Column:
    """The words of a text in lower case, in order."""
    # Lower-casing turns the Kelvin sign into an ASCII k; every other non-ASCII letter stays non-ASCII.
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ"))
    return F.regexp_extract_all(F.lower(plain), F.lit(_WORD), F.lit(0))


def rarity(docs: DataFrame, words: Sequence[str]) -> dict[str, float]:
    """Inverse document frequency over all rows of ``docs`` (``words``) of each given word."""
    wanted = F.array(*[F.lit(w) for w in words])
    seen = docs.select(F.explode(F.concat(F.array_intersect("words", wanted), F.array(F.lit("")))).alias("word"))
    # One row per licence word, and one for all documents.
    counts = {r["word"]: r["count"] for r in seen.groupBy("word").count().collect()}
    total = counts.get("", 0)
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) + 1e-6 for w in words}


def _starts(template: Template, idf: dict[str, float], lookups: int) -> Column:
    """Word positions where the template stands with its key phrase, as (start, score)."""
    words, key = template.words, template.key_positions
    exact = len(key) == len(words)
    rarest = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))[: 1 if exact else lookups]

    def begins(i: int) -> Column:
        return F.transform(F.filter("hits", lambda h: h["word"] == words[i]), lambda h: h["at"] - i)

    def at(start: Column, i: int) -> Column:
        return F.coalesce(F.get("words", start + i) == words[i], F.lit(False))

    total = sum(idf[w] for w in words)

    def scored(start: Column) -> Column:
        share = [F.when(at(start, i), idf[w] / total).otherwise(0.0) for i, w in enumerate(words)]
        return F.struct(start.alias("start"), (F.lit(1.0) if exact else reduce(Column.__add__, share)).alias("score"))

    found = F.filter(
        F.array_distinct(F.concat(*map(begins, rarest))),
        lambda start: (start >= 0) & reduce(Column.__and__, [at(start, i) for i in key]),
    )
    return F.transform(found, scored)


def find_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    base: Sequence[Template] = BASE_TEMPLATES,
    notices: Sequence[Template] = NOTICE_TEMPLATES,
    min_score: float = 0.8,
    lookups: int = 3,
) -> DataFrame:
    """One row per input row: ``n_words``, ``base`` and ``notices``.

    ``base`` and ``notices`` are arrays of (label, start, score): the places, in words from 0,
    where a template stands.  Notices need a score of ``min_score``; ``lookups`` is the number
    of a notice's rarest words that are looked up, so one changed word doesn't hide it.
    """
    templates = [*base, *notices]
    vocabulary = sorted({w for t in templates for w in t.words})
    rows = docs.select(F.col(doc_id).alias("id"), words_of(F.col(text)).alias("words"))
    idf = rarity(rows, vocabulary)
    indexed = {
        t.words[i]
        for t in templates
        for i in sorted(range(len(t.words)), key=lambda i: (-idf[t.words[i]], i))[:lookups]
    }
    hits = F.filter(
        F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda h: h["word"].isin(*sorted(indexed)),
    )

    def labelled(t: Template) -> Column:
        return F.transform(
            _starts(t, idf, lookups), lambda p: F.struct(F.lit(t.label).alias("label"), p["start"], p["score"])
        )

    def places(some: Sequence[Template]) -> Column:
        return F.filter(F.concat(*map(labelled, some)), lambda p: p["score"] >= min_score)

    return rows.select("id", "words", F.size("words").alias("n_words"), hits.alias("hits")).select(
        F.col("id").alias(doc_id), "n_words", places(base).alias("base"), places(notices).alias("notices")
    )
