"""Parsing raw space-separated ad report files.

Line 1 of a report file is its header: column names split on single spaces.
Each data line holds one value per header name, split on single spaces, so two
spaces in a row give an empty value.  Values map to columns by name; a column
the header lacks is null, and an empty value is null.  Count columns must be
strict integers (``NA`` there rejects the line); text columns are kept exactly.

Headers are joined to their data lines by file.  The header table has one row
per file and is broadcast when its counted size allows; otherwise adaptive skew
handling splits a file that holds a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab import spec
from clicklab.functions import text as tx
from clicklab.operators import joins

REPORT_COLUMNS = list(spec.REPORT_TEXT_COLUMNS) + list(spec.REPORT_INT_COLUMNS)
# Output order of parsed report rows.
PARSED_COLUMNS = ["zone_id", "banner_id", "geo", "browser", "proxy", "os",
                  "impressions", "clicks", "campaign_clicks", "conversions", "revenue"]


def report_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text, names, and whether it has the required columns."""
    names, usable = header_columns(F.col("text"))
    return lines.where(F.col("line_no") == 1).select(
        "file", F.col("text").alias("header_text"), names.alias("header"), usable.alias("usable")
    )


def classify_report_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines with their parsed columns and a rejection reason (null when accepted).

    Columns: file, line_no, text, usable, reason and the eleven report columns.
    """
    headers = report_headers(lines) if headers is None else headers
    hdr, _ = joins.broadcast_if_small(headers)
    data = lines.where(F.col("line_no") >= 2)
    return parse_with_header(data.join(hdr, "file", "left"))


def parse_with_header(joined: DataFrame) -> DataFrame:
    """Parse data lines that carry their file's ``header`` names and ``usable`` flag."""
    fields = tx.split_fields(F.col("text"), " ")
    joined = joined.withColumn("_fields", fields)
    values = {}
    for c in REPORT_COLUMNS:
        pos = F.array_position(F.col("header"), c)
        raw = F.when(pos > 0, F.get(F.col("_fields"), (pos - 1).cast("int")))
        values[c] = tx.empty_to_null(raw)
    staged = joined.select(
        "file", "line_no", "text", "header", "_fields", F.coalesce(F.col("usable"), F.lit(False)).alias("usable"),
        *[values[c].alias(f"_raw_{c}") for c in REPORT_COLUMNS],
    )
    bad_int = F.lit(False)
    for c in spec.REPORT_INT_COLUMNS:
        raw = F.col(f"_raw_{c}")
        bad_int = bad_int | (raw.isNotNull() & ~tx.is_integer_text(raw))
    reason = (
        F.when(F.col("header").isNull(), F.lit("missing_header"))
        .when(F.size("_fields") != F.size("header"), F.lit("field_count"))
        .when(bad_int, F.lit("bad_integer"))
    )
    return tx.parsed_rows(staged.select(
        "file",
        "line_no",
        "text",
        "usable",
        reason.alias("reason"),
        *[(tx.parse_integer(F.col(f"_raw_{c}")) if c in spec.REPORT_INT_COLUMNS else F.col(f"_raw_{c}")).alias(c)
          for c in PARSED_COLUMNS],
    ))


def header_columns(header_text: F.Column) -> tuple[F.Column, F.Column]:
    """(names, usable) of a header line."""
    names = tx.split_fields(header_text, " ")
    usable = F.lit(True)
    for c in spec.REPORT_REQUIRED:
        usable = usable & F.array_contains(names, c)
    return names, usable


def scan_report(lines: DataFrame) -> DataFrame:
    """Accepted report data lines as typed rows (file, line_no and the eleven columns)."""
    parsed = classify_report_lines(lines)
    return parsed.where(F.col("reason").isNull()).select("file", "line_no", *PARSED_COLUMNS)


def rejected_report_lines(
    lines: DataFrame, headers: DataFrame | None = None, parsed: DataFrame | None = None
) -> DataFrame:
    """Files missing a required column (line 1, ``missing_required``) and rejected data lines.

    ``headers`` and ``parsed`` may be passed when the caller has them already.
    """
    headers = report_headers(lines) if headers is None else headers
    parsed = classify_report_lines(lines, headers) if parsed is None else parsed
    bad_files = headers.where(~F.col("usable")).select(
        "file", F.lit(1).cast("bigint").alias("line_no"), F.col("header_text").alias("text"),
        F.lit("missing_required").alias("reason"),
    )
    bad_lines = parsed.where(F.col("reason").isNotNull()).select(
        "file", "line_no", "text", "reason"
    )
    return bad_files.unionByName(bad_lines)
