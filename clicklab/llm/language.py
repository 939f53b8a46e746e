"""Language of a text by compression.

Text compresses best with a dictionary of its own language.  For each language a bounded
sample of labelled texts becomes a raw-content zstandard dictionary; the letters of a text are
encoded with each, block by block, and it belongs to the language with the fewest bytes.  The
score is the margin to the second, as a share of its bytes; ties go to the language with more
labelled texts.  A text of some length with a narrow margin fits no language and is rejected.

Texts that are null or have no letter have no language (``und``, score 0) and are rejected.
If nothing was labelled, all texts have no language, but those with letters aren't rejected.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Narrowest margin of a text whose letters take at least LONG_ENOUGH bytes; shorter ones prove little.
MIN_MARGIN, LONG_ENOUGH = 0.01, 500
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Bytes encoded at once, so that long texts keep drawing on the dictionary, not on themselves.
_BLOCK = 1 << 12
#: Short matches matter: languages differ in syllables.
_SETTINGS = dict(
    strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=18, hash_log=16, chain_log=16, search_log=3, write_content_size=0
)


def _letters(text: str) -> str:
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


def fit_dictionaries(
    labelled: DataFrame, text: str = "text", lang: str = "lang", excerpts: int = 48, chars: int = 2048
) -> dict[str, bytes]:
    """Dictionary content for each language, most frequent first: ``excerpts`` texts at most, ``chars`` characters of each.

    The texts are those with the smallest hash in each of ``excerpts`` random parts of a
    language, so the sample is the same on every run and its size doesn't grow with the table.
    Rows without language, text or letters are left out; ids play no part, so they may be null.
    """
    rows = labelled.select(F.xxhash64(text).alias("draw"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    parts = rows.groupBy("lang", F.pmod("draw", F.lit(excerpts)).alias("part"))
    chosen = parts.agg(F.min("draw").alias("draw"), F.count("*").alias("rows")).collect()
    frequency = {r["lang"]: 0 for r in sorted(chosen, key=lambda r: r["lang"])}
    for r in chosen:
        frequency[r["lang"]] += r["rows"]
    excerpt = F.substring("text", 1, chars)
    sample = rows.filter(F.col("draw").isin([r["draw"] for r in chosen])).groupBy("lang", "draw").agg(F.min(excerpt).alias("text"))
    content = {name: b"" for name in sorted(frequency, key=frequency.get, reverse=True)}
    for row in sorted(sample.collect()):
        content[row["lang"]] += _letters(row["text"]).encode() + b" "
    return content


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for a text column."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        encoders = []
        for content in dictionaries.values():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            encoders.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=known))
        found = []
        for t in texts:
            letters = any(map(str.isalpha, t or ""))
            if not letters or not encoders:
                found.append((UNKNOWN, 0.0, not letters))
                continue
            data = _letters(t).encode()
            blocks = [data[i : i + _BLOCK] for i in range(0, len(data), _BLOCK)]
            sizes = {name: sum(len(e.compress(b)) for b in blocks) for name, e in zip(dictionaries, encoders)}
            best, *others = sorted(sizes, key=sizes.get)
            margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
            found.append((best, margin, margin < MIN_MARGIN and len(data) >= LONG_ENOUGH))
        return pd.DataFrame(found, columns=["lang", "score", "rejected"])

    return classify(text)
