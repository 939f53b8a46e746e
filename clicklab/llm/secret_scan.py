"""Credentials in text, found through an inverted index of trigrams.

Each rule is a regular expression.  From its parse tree follow trigrams that any match
must contain, as a Boolean query: clauses that must all hold, each met by one of several
sets of trigrams.  The index lists, for each trigram that some query names, the documents
holding it; intersecting these lists leaves a rule's candidate documents, and only those are
searched with the rule's expression.  A rule without mandatory trigrams searches every
document.

All work is done by DataFrame functions.  Offsets count code points; ends are exclusive.
Null texts count as empty.  Rows with equal or null ids are each scanned in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  Matches whose ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}", min_length=32),
)
PROVIDER_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + PROVIDER_RULES

#: A clause holds when all trigrams of one of its sets occur.
Clause = frozenset[frozenset[str]]
_MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that hold for every text ``pattern`` matches, over lower-cased trigrams; none if nothing is mandatory."""
    clauses: list[Clause] = []

    def close(run: set[str]) -> None:
        sets = frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run)
        if frozenset() not in sets:
            clauses.append(frozenset(s for s in sets if not any(other < s for other in sets)))

    def walk(items: Iterable) -> None:
        run = {""}
        for item in items:
            strings = _strings([item])
            joined = strings and {a + b for a in run for b in strings}
            if joined and len(joined) <= _MOST_STRINGS:
                run = joined
                continue
            close(run)
            run = strings or {""}
            kind, arg = item
            if not strings and kind is op.SUBPATTERN:
                walk(arg[-1])
            elif not strings and kind in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[0] > 0:
                walk(arg[-1])
        close(run)

    walk(_parser.parse(pattern))
    return clauses


def _strings(items: Iterable) -> set[str] | None:
    """All strings that a piece of a parse tree can match, or None if they are many."""
    found = {""}
    for kind, arg in items:
        if kind is op.LITERAL:
            one = {chr(arg).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in arg):
            one = {chr(a).lower() for _, a in arg}
        elif kind is op.SUBPATTERN:
            one = _strings(arg[-1])
        elif kind is op.BRANCH:
            each = [_strings(branch) for branch in arg[1]]
            one = None if None in each else set().union(*each)
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[1] == 1:
            one = (s := _strings(arg[2])) and s | {""}
        else:
            one = None
        if one is None or len(found) * len(one) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in one}
    return found


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (``trigram``, ``id``) of the given trigrams over ``docs`` (``id``, ``text``), ignoring case."""
    wanted = F.array(*[F.lit(t) for t in trigrams])
    # The one-element array binds the lower-cased text once for all trigrams.
    found = F.transform(F.array(F.lower("text")), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return docs.select("id", F.explode(found[0]).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(``id``, ``rules``): the kinds whose trigram query the document's postings meet."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    named = sorted({(t, k) for k, clauses in queries.items() for c in clauses for s in c for t in s})
    index = trigram_index(docs, sorted({t for t, _ in named}))
    # One row per trigram and rule: its size follows from the rules alone.
    wanted = F.broadcast(docs.sparkSession.createDataFrame(named, "trigram string, kind string"))
    grams = index.join(wanted, "trigram").groupBy("id", "kind").agg(F.collect_set("trigram").alias("grams"))

    def holds(clauses: list[Clause]) -> Column:
        sets = [[F.size(F.array_except(F.array(*map(F.lit, sorted(s))), "grams")) == 0 for s in c] for c in clauses]
        return reduce(Column.__and__, [reduce(Column.__or__, c) for c in sets])

    met = reduce(Column.__or__, [(F.col("kind") == k) & holds(clauses) for k, clauses in queries.items()])
    return grams.filter(met).groupBy("id").agg(F.collect_set("kind").alias("rules"))


def match_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Array of (start, rank, kind, end) of the rule's leftmost non-overlapping matches."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), whole.alias("hit"), value.alias("value")
    )
    none = F.lit(None).cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array()).alias("spans"))

    def step(seen: Column, piece: Column) -> Column:
        begin = seen["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        keep = F.length(piece["value"]) >= rule.min_length
        return F.struct(
            end.alias("at"), F.when(keep, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans")
        )

    return F.aggregate(pieces, start, step, lambda seen: seen["spans"])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """(``doc_id``, ``secrets``) for every row; secrets: array of (start, rank, kind, end), by start, then rule order."""
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    if indexed:
        found = candidates(rows, indexed).withColumnRenamed("id", "found_id")
        rows = rows.join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int>>)")
    spans = [
        F.when(F.array_contains("rules", r.kind), match_spans(F.col("text"), r, i)).otherwise(none)
        if r in indexed
        else match_spans(F.col("text"), r, i)
        for i, r in enumerate(rules)
    ]
    return rows.select(F.col("id").alias(doc_id), F.array_sort(F.flatten(F.array(*spans))).alias("secrets"))
