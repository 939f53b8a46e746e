"""Wide headerless tab-separated files: copy as text, cut columns, parse examples.

Lines are split on tab; a line with more than ``width`` fields is rejected and a
shorter one is padded with empty fields.  Fields are text throughout: ``007``
stays ``007``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.functions import text as tx
from clicklab.sources.example_lines import parse_fields
from clicklab import spec

DEFAULT_WIDTH = 40
# Label, first integer and first two categoricals of the 40-field layout.
EXAMPLE_FIELDS = (0, 1, 14, 15)


def padded_fields(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Lines with ``fields`` padded to ``width`` and ``over_wide`` for rejected lines."""
    fields = tx.split_fields(F.col("text"))
    staged = lines.select("file", "line_no", "text", fields.alias("_split"))
    return tx.parsed_rows(staged.select(
        "file", "line_no", "text",
        F.concat("_split", F.array_repeat(F.lit(""), F.greatest(F.lit(width) - F.size("_split"), F.lit(0)))).alias("fields"),
        (F.size("_split") > width).alias("over_wide"),
    ))


def rewrite_wide(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Kept lines as ``width`` tab-joined text fields."""
    p = padded_fields(lines, width)
    return p.where(~F.col("over_wide")).select("file", "line_no", F.array_join("fields", "\t").alias("text"))


def select_wide(lines: DataFrame, positions: Sequence[int] = EXAMPLE_FIELDS, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Kept lines cut to the given 0-based field positions, tab-joined."""
    p = padded_fields(lines, width)
    picked = F.array(*[F.get(F.col("fields"), i) for i in positions])
    return p.where(~F.col("over_wide")).select("file", "line_no", F.array_join(picked, "\t").alias("text"))


def over_wide_lines(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Lines with more than ``width`` fields, for quarantine."""
    p = padded_fields(lines, width)
    return p.where(F.col("over_wide")).select("file", "line_no", "text", F.lit("field_count").alias("reason"))


def classify_wide_examples(lines: DataFrame, positions: Sequence[int] = EXAMPLE_FIELDS, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Wide lines cut to the example fields and parsed by the example rules."""
    # As in example files, one carriage return at the end of a line isn't part of its last field.
    p = padded_fields(lines.withColumn("text", tx.strip_one_cr(F.col("text"))), width)
    cut = p.select(
        "file", "line_no", "text", "over_wide",
        *[tx.unquote(F.get(F.col("fields"), i)).alias(n) for i, n in zip(positions, ("_label", "_int", "_c2", "_c3"))],
    )
    parsed = parse_fields(cut, True)
    reason = F.when(F.col("over_wide"), F.lit("field_count")).otherwise(F.col("_reason"))
    return tx.parsed_rows(parsed.select(
        "file", "line_no", "text", reason.alias("reason"),
        spec.LABEL, spec.INT_FEATURES[0], *spec.CATEGORICAL_FEATURES,
    ))


def rejected_wide_examples(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Wide lines that don't become examples, with the first reason."""
    parsed = classify_wide_examples(lines, width=width)
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "text", "reason")


def wide_to_examples(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    parsed = classify_wide_examples(lines, width=width)
    return parsed.where(F.col("reason").isNull()).select(
        "file", "line_no", spec.LABEL, *spec.INT_FEATURES, *spec.CATEGORICAL_FEATURES
    )


def classify_typed_lines(lines: DataFrame, columns: spec.ExampleSpec) -> DataFrame:
    """Wide lines with exactly the label, integers and categoricals of ``columns``, parsed by the example rules.

    Rejected lines keep their text and have the first ``reason``; accepted ones have neither.
    """
    names = [columns.label, *columns.integers]
    split = tx.split_fields(tx.strip_one_cr(F.col("text")))
    fields = lines.select("file", "line_no", "text", F.transform(split, tx.unquote).alias("_fields"))
    numbers = F.transform(F.slice("_fields", 1, len(names)), lambda f: F.struct(f.alias("text"), tx.parse_integer(f).alias("value")))
    typed = tx.parsed_rows(fields.withColumn("_numbers", numbers))
    label = F.get("_numbers", F.lit(0))
    reason = (
        F.when(F.size("_fields") != len(names) + len(columns.categoricals), "field_count")
        .when(label["text"] == "", "label_missing")
        .when(F.exists("_numbers", lambda n: (n["text"] != "") & n["value"].isNull()), "bad_integer")
    )
    return typed.select(
        "file", "line_no", F.when(reason.isNotNull(), F.col("text")).alias("text"), reason.alias("reason"),
        *[F.coalesce(F.get("_numbers", F.lit(i))["value"], F.lit(spec.INT_DEFAULT).cast("bigint")).alias(n) for i, n in enumerate(names)],
        *[F.get("_fields", F.lit(i)).alias(c) for i, c in enumerate(columns.categoricals, len(names))],
    )
