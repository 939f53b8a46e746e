"""How the word use of each source departs from its language and from other sources.

Terms are runs of letters and non-ASCII characters, A-Z lower-cased; each language keeps the
terms that enough of its documents contain.  A group (language and source), or a whole
language, uses a term at the smoothed rate 1 + floor(10**9 * (count + 5) / (total + 5 * terms)),
computed exactly.

``distances`` adds up the differences between two sources over all kept terms.  Only terms that
both use need a join; a term that neither uses adds the same for every pair, and one that a
single source uses adds what depends on its own rate alone.

``overused_terms`` finds the terms whose rate in a group exceeds that of the language most.  A term
is dominated by another one with at least its count in the group, at most its count in the
language and an earlier place in UTF-8 order: that one always ranks before it.  So each partition keeps only
terms dominated by fewer than ``most`` others (the skyband), the skybands of a group are merged in the same way,
and the few terms left are ranked exactly.

Null texts, languages and sources count as empty; repeated rows count each time.  A group
without terms still has distances, an empty table gives empty results.  Long texts take
about ten times their size in memory, one at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklab.llm.work import materialise
from clicklab.operators.joins import broadcast_if_small

#: Lower-cases A-Z and turns all other ASCII characters but letters into blanks.  Bytes of other characters stay.
_TO_WORDS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
#: Counters that a task holds before it hands them on.
_MOST_HELD = 300_000
_PAIR = ["lang", "first", "second"]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per group and term; an empty term marks every group that occurs."""
    names = ["lang", "source", "term", "count", "docs"]
    counts: dict[tuple, Counter] = {}
    docs: dict[tuple, Counter] = {}

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            of_group = docs[lang, source]
            n = len(terms)
            columns = [[lang] * n, [source] * n, list(terms), list(terms.values()), [of_group[t] for t in terms]]
            types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = text.translate(_TO_WORDS).split()
            counts.setdefault((lang, source), Counter({b"": 0})).update(words)
            docs.setdefault((lang, source), Counter()).update(set(words))
        if sum(map(len, counts.values())) > _MOST_HELD:
            yield from handed_on()
    yield from handed_on()


def term_counts(docs: DataFrame, min_docs: int = 30) -> DataFrame:
    """``count`` of each kept term per lang and source, with its count in the language.

    ``counted`` is true on one row of each term of a language.  Every group also has a row with an empty term.
    """
    groups = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    rows = docs.select(*groups, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Tasks hand on counts, not words: a frequent term is one row a task.
    partial = rows.mapInArrow(_count_terms, "lang string, source string, term binary, count long, docs long")
    summed = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs")
    )
    term = Window.partitionBy("lang", "term")
    kept = summed.select(
        "lang",
        "source",
        F.col("term").cast("string").alias("term"),
        "count",
        F.sum("count").over(term).alias("lang_count"),
        F.sum("docs").over(term).alias("docs"),
        ((F.row_number().over(term.orderBy("source")) == 1) & (F.length("term") > 0)).alias("counted"),
    )
    return materialise(kept.filter((F.col("docs") >= min_docs) | (F.col("term") == "")).drop("docs"), "term-counts")


def _rate(count: str, total: str) -> Column:
    """Null where a language keeps no term and nothing can be counted."""
    return F.expr(f"1 + (1000000000BD * ({count} + 5)) div nullif({total} + 5 * terms, 0)")


def group_totals(counts: DataFrame) -> DataFrame:
    """Per group: its total count, that of the language, the language's number of terms, and the rate of an absent term."""
    langs = counts.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_if("counted").alias("terms"))
    groups = counts.groupBy("lang", "source").agg(F.sum("count").alias("total")).join(langs, "lang")
    return materialise(groups.withColumn("absent", _rate("0", "total")), "group-totals")


def distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, in both directions."""
    small, _ = broadcast_if_small(groups)
    used = counts.filter("term != ''").join(small, ["lang", "source"])
    used = used.select("lang", "source", "term", _rate("count", "total").alias("rate"), "absent")
    a, b = used.alias("a"), used.alias("b")
    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    other, _ = broadcast_if_small(other)

    neither = groups.join(other, "lang").filter("source < other").select(
        "lang",
        F.col("source").alias("first"),
        F.col("other").alias("second"),
        F.coalesce(F.col("terms") * F.abs(F.col("absent") - F.col("other_absent")), F.lit(0)).alias("value"),
    )
    rates = used.groupBy("lang", "source", "rate", "absent").count()
    one = rates.join(other, "lang").filter("source != other").select(
        "lang",
        F.least("source", "other").alias("first"),
        F.greatest("source", "other").alias("second"),
        F.expr("count * (abs(rate - other_absent) - abs(absent - other_absent))").alias("value"),
    )
    both = a.join(b, ["lang", "term"]).filter("a.source < b.source").select(
        "lang",
        F.col("a.source").alias("first"),
        F.col("b.source").alias("second"),
        F.expr(
            "abs(a.rate - b.rate) - abs(a.rate - b.absent) - abs(b.rate - a.absent) + abs(a.absent - b.absent)"
        ).alias("value"),
    )
    parts = [part.groupBy(*_PAIR).agg(F.sum("value").alias("value")) for part in (neither, one, both)]
    summed = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*_PAIR).agg(F.sum("value").alias("value"))
    ways = F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in (_PAIR[1:], _PAIR[:0:-1])])
    return summed.select("lang", F.inline(ways), "value")


def skyband(terms: pd.DataFrame, most: int, block: int = 512) -> pd.DataFrame:
    """The terms of one group that fewer than ``most`` others dominate.

    In the order used here every term follows those that dominate it.  A term with ``most`` of
    them has as many among the kept ones, so only these are compared.
    """
    terms = terms.sort_values(["count", "lang_count", "term"], ascending=[False, True, True])
    lang_count, place = terms["lang_count"].to_numpy(), np.empty(len(terms), dtype=np.int64)
    place[np.argsort(terms["term"].to_numpy(dtype=object))] = np.arange(len(terms))
    kept = np.zeros(len(terms), dtype=bool)
    for start in range(0, len(terms), block):
        here = slice(start, start + block)
        others = np.concatenate([np.flatnonzero(kept[:start]), np.arange(start, min(start + block, len(terms)))])
        dominates = (lang_count[others] <= lang_count[here, None]) & (place[others] < place[here, None])
        dominates &= others < np.arange(start, start + len(lang_count[here]))[:, None]
        kept[here] = dominates.sum(axis=1) < most
    return terms[kept]


def overused_terms(counts: DataFrame, groups: DataFrame, most: int = 50) -> DataFrame:
    """(lang, source, item, value, rank) of the ``most`` terms of each group whose rate exceeds the language's most."""
    groups, _ = broadcast_if_small(groups)
    excess = (_rate("count", "total") - _rate("lang_count", "lang_total")).alias("value")
    used = counts.filter("term != '' and count > 0").join(groups, ["lang", "source"])
    used = used.select("lang", "source", "term", "count", "lang_count", excess).filter("value > 0")

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def reduced(rows: list[pd.DataFrame]) -> pd.DataFrame:
            each = pd.concat(rows).groupby(["lang", "source"], sort=False)
            return pd.concat([skyband(group, most) for _, group in each])

        held, waiting = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                waiting += len(batch)
            if waiting > max(1 << 16, len(held[0]) if held else 0):
                held, waiting = [reduced(held)], 0
        if held:
            yield reduced(held)

    partial = used.mapInPandas(reduce, used.schema)
    merged = partial.repartition("lang", "source").mapInPandas(reduce, used.schema)
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    ranked = merged.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.select("lang", "source", F.col("term").alias("item"), "value", "rank")
