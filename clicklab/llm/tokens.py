"""Token counts of a byte-level BPE tokenizer, for texts of any length.

The tokenizers library encodes every piece of text.  A huge text is encoded in overlapping
chunks: inside an overlap, both encodings are compared, and the text is spliced where both
start a new word.  Word splitting only looks ahead, so from such a place on both must go
on alike; a place close to the end of a chunk isn't used, as its last words may be cut.
If an overlap has no such place, it is widened.

Shorter texts are split at single blanks between letters, where this kind of tokenizer always
starts a word, and the counts of repeated pieces are remembered.  Null texts count as empty.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

#: Characters of a chunk and of its overlap with the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Words at the end of a chunk that may still change with what follows.
_UNSETTLED = 3
_BETWEEN_WORDS = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
#: Pieces remembered at most, and the characters of the longest of them.
_MOST_REMEMBERED, _LONGEST_REMEMBERED = 1 << 18, 64


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, definition: str):
        kind = json.loads(definition)
        splitter = kind["pre_tokenizer"] or {}
        special = [t["content"] for t in kind["added_tokens"]]
        plain = not kind["normalizer"] and not any(" " in s for s in special)
        if not plain or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError("only byte-level tokenizers that split words and leave the text as it is are supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.longest_special = max(map(len, special), default=0)
        self.remembered: dict[str, int] = {}

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        return self._spliced(text, chunk, overlap) if len(text) > chunk else self._in_pieces(text)

    def _encode(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _in_pieces(self, text: str) -> int:
        first, *others = _BETWEEN_WORDS.split(text)
        total, known = len(self._encode(first)), self.remembered
        for piece in others:
            n = known.get(piece)
            if n is None:
                if len(known) >= _MOST_REMEMBERED:
                    known.clear()
                n = len(self._encode(" " + piece))
                if len(piece) <= _LONGEST_REMEMBERED:
                    known[piece] = n
            total += n
        return total

    def _word_starts(self, text: str, start: int, end: int) -> dict[int, int]:
        """Place in the text of each word that starts in this chunk, with the number of tokens before it."""
        encoding = self._encode(text[start:end])
        words, offsets = encoding.word_ids, encoding.offsets
        starts = {start + offsets[i][0]: i for i in range(len(words)) if i == 0 or words[i] != words[i - 1]}
        return starts | {end: len(words)}

    def _spliced(self, text: str, chunk: int, overlap: int) -> int:
        total, start, end = 0, 0, chunk
        here = self._word_starts(text, start, end)
        begun = start  # tokens up to here are counted
        while end < len(text):
            shared, width = None, overlap
            while shared is None:
                after = max(begun, end - width)
                following = min(len(text), after + max(chunk, 2 * width))
                there = self._word_starts(text, after, following)
                # A special string cut by the chunk's edge reads as other words for its length.
                settled = sorted(here)[: -_UNSETTLED - 1]
                settled = [p for p in settled if after + self.longest_special < p < end - self.longest_special and p in there]
                if settled:
                    shared = settled[-1]
                elif after == begun:
                    # Nothing to splice in the whole chunk: extend it instead.
                    end = min(len(text), end + chunk)
                    here = self._word_starts(text, begun, end)
                    width = overlap
                    if end == len(text):
                        break
                else:
                    width *= 2
            if shared is None:
                break
            total += here[shared] - here[begun]
            begun, here, end = shared, there, following
        return total + here[len(text)] - here[begun]


@cache
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column.  ``tokenizer``: path of a tokenizers JSON file on the driver."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        counter = _counter(definition)
        return pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return count(text)
