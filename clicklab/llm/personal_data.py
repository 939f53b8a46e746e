"""Personal data in text, also where its writer disguised it.

Addresses, IPs, card and phone numbers are searched twice: in the text as it stands, and in
a normalised copy in which look-alike characters, spelled digits and "at"/"dot" disguises
are written plainly.  Each replacement records the stretch it came from, so a span of the
normalised copy maps back to the characters of the source.  Spans of the plain search always
stay; the second search adds those that none of their kind covers, so a partly disguised
identifier is also listed whole.  Invisible characters are left out of the copy.

Digit words in a row, or between digits, count as digits.  A lone one before or after a number
is part of it only if there is no identifier without it: "+1 555 123 4567 one more time" holds
just the number.

Offsets count code points; ends are exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run that fails from its start fails from every later digit too.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")

# Cyrillic and Greek letters drawn like Latin ones, each above its look-alike.
_LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕԁһАВЕКМНОРСТХІЈЅοανΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhABEKMHOPCTXIJSoavABEZHIKMNOPTYX",
)
_DIGIT_WORDS = {
    **dict(zip("zero one two three four five six seven eight nine".split(), "0123456789")),
    **dict(zip("zéro un deux trois quatre cinq six sept huit neuf".split(), "0123456789")),
    **dict(zip("null eins zwei drei vier fünf sechs sieben acht neun".split(), "0123456789")),
    **dict(zip("cero uno dos tres cuatro cinco seis siete ocho nueve".split(), "0123456789")),
}
_DIGIT = r"(?:" + "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True)) + r")"
_DOT = r"(?:\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}|\s{1,3}dot\s{1,3})"
_DISGUISES = re.compile(
    # "at" in brackets, or bare when a disguised dot follows the next word
    r"(?P<at>\s{0,3}[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]\s{0,3}|\s{1,3}at\s{1,3}(?=[a-z0-9-]{1,63}" + _DOT + r"))"
    r"|(?P<dot>" + _DOT + r")"
    r"|(?P<plus>\bplus (?=" + _DIGIT + r"\b|[0-9]))"
    r"|(?P<digit>\b" + _DIGIT + r"\b)",
    re.IGNORECASE,
)
#: What joins a digit word to the next one, to a digit or to a disguised dot.
_NEXT = re.compile(r"[ -]{1,2}(?:(?P<digit>[0-9])|" + _DIGIT + r"\b)|" + _DOT, re.IGNORECASE)
_DIGIT_BEFORE = re.compile(r"[0-9][ -]{1,2}\Z")
#: Soft hyphens, zero-width characters, and marks of writing direction.
_UNSEEN = re.compile("[\u00ad\u180e\u200b-\u200f\u202a-\u202e\u2060-\u2069\ufeff]+")

Span = tuple[str, int, int]
#: Maps the start and end of a span of a copy to those in its source.
Back = Callable[[int, int], tuple[int, int]]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches around each @, without trying every start of a long word."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def plain_spans(text: str) -> list[Span]:
    """(kind, start, end) of the identifiers in the text as it stands, by kind, then start."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0]) if m.end() - m.start() <= 38 else ""
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return found


def _compatible_forms() -> dict[int, str]:
    """Letters, decimal digits, blanks and marks whose Unicode compatibility form is one ASCII character."""
    kinds = {"Lu", "Ll", "Nd", "Zs", "Po", "Pd", "Sm", "Ps", "Pe"}
    forms = {}
    for code in range(0x80, sys.maxunicode + 1):
        if unicodedata.category(c := chr(code)) in kinds:
            plain = str(unicodedata.decimal(c)) if unicodedata.category(c) == "Nd" else unicodedata.normalize("NFKC", c)
            if len(plain) == 1 and plain.isascii():
                forms[code] = plain
    return forms | {k: chr(v) for k, v in _LOOK_ALIKES.items()}


def _rewrite(text: str, changes: Iterable[tuple[int, int, str]]) -> tuple[str, Back]:
    """The text with the stretches (start, end) replaced, and a function that maps a span of it back."""
    pieces, starts, shifts, at, length = [], [0], [(0, 0)], 0, 0
    for start, end, new in changes:
        pieces += [text[at:start], new]
        length += start - at
        # Inside a replacement both ends map to the whole stretch it came from.
        starts += [length, length + len(new)]
        shifts += [(start, end), (end, end)]
        at, length = end, length + len(new)
    pieces.append(text[at:])

    def back(start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        first = shifts[i][0] + start - starts[i]
        last = shifts[j][1] if shifts[j][1] > shifts[j][0] else shifts[j][0] + end - starts[j]
        return first, last

    return "".join(pieces), back


def _disguises(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Replacements of all disguises, and of lone digit words before or after a number."""
    plain = {"at": "@", "dot": ".", "plus": "+"}
    sure, lone, last = [], [], -1
    for m in _DISGUISES.finditer(text):
        start, end = m.span()
        if m.lastgroup != "digit":
            sure.append((start, end, plain[m.lastgroup]))
            last = end
            continue
        change = start, end, _DIGIT_WORDS[m[0].lower()]
        after = _NEXT.match(text, end)
        digit_before = _DIGIT_BEFORE.search(text, max(0, start - 3), start)
        digit_after = after and after["digit"]
        follows = last >= 0 and not text[last:start].strip(" -") and start - last <= 2
        if follows or (after and not digit_after) or (digit_before and digit_after):
            sure.append(change)
            last = end
        elif digit_before or digit_after:
            lone.append(change)
    return sure, lone


def normalised(text: str, forms: dict[int, str]) -> Iterator[tuple[str, Back, bool]]:
    """Copies of the text without disguises, each with a function that maps its spans back to the source.

    There is none if nothing is disguised.  The flag marks the copy in which lone digit words
    beside a number are digits too.
    """
    source, unseen = text, None
    if not text.isascii():
        if _UNSEEN.search(text):
            text, unseen = _rewrite(text, ((*m.span(), "") for m in _UNSEEN.finditer(text)))
        text = text.translate(forms)  # one character for one: offsets stay
    sure, lone = _disguises(text)
    for changes in (sure, sorted(sure + lone)) if lone else (sure,):
        plain, back = _rewrite(text, changes)
        if plain != source:
            yield plain, (lambda a, b, back=back: unseen(*back(a, b))) if unseen else back, len(changes) > len(sure)


def _furthest(spans: list[Span]) -> Callable[[str, int], int]:
    """Function of (kind, place): the furthest end of the spans of that kind that start before the place."""
    starts, ends = defaultdict(list), defaultdict(list)
    for kind, start, end in sorted(spans):
        starts[kind].append(start)
        ends[kind].append(max([end, *ends[kind][-1:]]))
    return lambda kind, place: ends[kind][i - 1] if (i := bisect_left(starts[kind], place)) else 0


def all_spans(text: str, forms: dict[int, str]) -> tuple[list[Span], list[Span]]:
    """The plain spans, and those that only the normalised copies show."""
    base = plain_spans(text)
    added: list[Span] = []
    for plain, back, with_lone in normalised(text, forms):
        furthest = _furthest(base + added)
        for kind, *place in plain_spans(plain):
            start, end = back(*place)
            # A lone digit word makes no known identifier longer.
            known = furthest(kind, end) > start if with_lone else furthest(kind, start + 1) >= end
            if not known:
                added.append((kind, start, end))
    return base, added


def personal_data(text: Column) -> Column:
    """Struct of two arrays of (kind, start, end): ``plain``, and ``disguised`` spans."""
    forms = _compatible_forms()
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"plain {span}, disguised {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [all_spans(t or "", forms) for t in texts]
        as_rows = [[[dict(kind=k, start=a, end=b) for k, a, b in spans] for spans in pair] for pair in found]
        return pd.DataFrame(as_rows, columns=["plain", "disguised"])

    return find(text)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``plain``, ``disguised``) for every row, repeated rows included."""
    return docs.select(doc_id, personal_data(F.col(text)).alias("found")).select(doc_id, "found.plain", "found.disguised")
