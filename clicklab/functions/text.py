"""Expressions for parsing and formatting delimited text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
# Optional minus sign followed by ASCII decimal digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def strip_one_cr(text: Column) -> Column:
    """Remove a single trailing carriage return."""
    return F.regexp_replace(text, r"\r\z", "")


def split_fields(text: Column, sep: str = TAB) -> Column:
    """Split on every occurrence of a one-character separator, keeping empty fields.

    An empty line gives one empty field.
    """
    pattern = "\\" + sep if sep in r".^$*+?()[]{}|\\" else sep
    return F.split(text, pattern, -1)


def unquote(field: Column) -> Column:
    """Drop enclosing double quotes from a field wholly enclosed in them.

    Doubled quotes inside such a field become one quote.  Other fields are kept.
    """
    enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_integer(field: Column) -> Column:
    """The long value of strict integer text, else null (overflow included)."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def is_integer_text(field: Column) -> Column:
    """True when the field is an optional minus sign and digits within the long range."""
    return parse_integer(field).isNotNull()


def empty_to_null(field: Column) -> Column:
    return F.when(field != "", field)


def quote_tsv(value: Column) -> Column:
    """Format a text value as a tab-separated field.

    A value holding a tab, double quote, carriage return or line feed is
    enclosed in double quotes with inner quotes doubled; others are verbatim.
    A null becomes the empty field.
    """
    needs = value.rlike('[\t"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(value), F.lit(""))


def number_field(value: Column) -> Column:
    """A number in plain decimal, or the empty field for null."""
    return F.coalesce(value.cast("string"), F.lit(""))


def file_name(path: Column) -> Column:
    """The part of a path after its last slash."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parsed_rows(df):
    """Fix computed columns as the output of a one-row generator.

    Filters on parse results (``reason is null``) would otherwise be pushed below
    the projections that compute them and re-evaluate the whole parse inside the
    filter condition.  A generator's output cannot be pushed through, so each
    line is split and typed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
