"""Parsing raw example, report and wide lines; writing and reading TSV files.

The malformed lines below are made up for these tests.
"""

import glob
import os

from pyspark.sql import functions as F
from clicklab.plans import text as text_plans
from clicklab.sources import report_lines as rl
from clicklab.sources import wide_lines as wl

LINES = "file string, line_no long, text string"

EXAMPLE_LINES = [
    ("b/train.tsv", 1, "1\t5\tz1\tUS"),
    ("b/train.tsv", 2, "0\t\tz1\t\r"),
    ("b/train.tsv", 3, '1\t-007\t"a ""b"""\t"US"'),
    ("b/train.tsv", 4, ""),
    ("b/train.tsv", 5, "1\t2\tz1"),
    ("b/train.tsv", 6, "1\t2\tz1\tUS\tX"),
    ("b/train.tsv", 7, "\t2\tz1\tUS"),
    ("b/train.tsv", 8, "1\t3.0\tz1\tUS"),
    ("b/train.tsv", 9, "x\tabc\tz1\tUS"),
    ("b/train.tsv", 10, "1\t99999999999999999999\tz1\tUS"),
    ("b/eval.tsv", 1, "-1\t4\t z \tＵＳ"),
    ("b/test.tsv", 1, "4\tz1\tUS"),
    ("b/test.tsv", 2, "1\t4\tz1\tUS"),
    ("b/test.tsv", 3, "abc\tz1\tUS"),
    ("b/other.txt", 1, "1\t1\t1\t1"),
]


REPORT_LINES = [
    ("reports/b1/train_report.txt", 1, "geo zone_id impressions conversions os"),
    ("reports/b1/train_report.txt", 2, "NA 11 120 0 ios"),
    ("reports/b1/train_report.txt", 3, "US 12 75 2 "),
    ("reports/b1/train_report.txt", 4, "DE  9 1 linux"),
    ("reports/b1/train_report.txt", 5, "DE 13 NA 1 linux"),
    ("reports/b1/train_report.txt", 6, "DE 13 5 1"),
    ("reports/b1/test_report.txt", 1, "zone_id impressions conversions"),
    ("reports/b1/test_report.txt", 2, "11 3 3"),
    ("reports/b1/test_report.txt", 3, "11 x 3"),
]


def test_report_parsing_by_header_name(spark):
    lines = spark.createDataFrame(REPORT_LINES, LINES)
    got = {(r.file, r.line_no): (r.zone_id, r.geo, r.os, r.impressions, r.conversions, r.clicks) for r in rl.scan_report(lines).collect()}
    assert got == {
        ("reports/b1/train_report.txt", 2): ("11", "NA", "ios", 120, 0, None),
        ("reports/b1/train_report.txt", 3): ("12", "US", None, 75, 2, None),
        ("reports/b1/train_report.txt", 4): (None, "DE", "linux", 9, 1, None),
        ("reports/b1/test_report.txt", 2): ("11", None, None, 3, 3, None),
    }
    bad = {(r.file, r.line_no): r.reason for r in rl.rejected_report_lines(lines).collect()}
    assert bad == {
        ("reports/b1/train_report.txt", 5): "bad_integer",
        ("reports/b1/train_report.txt", 6): "field_count",
        ("reports/b1/test_report.txt", 1): "missing_required",
        ("reports/b1/test_report.txt", 3): "bad_integer",
    }


def test_wide_lines(spark):
    base = ["f%d" % i for i in range(40)]
    base[1] = "007"
    base[15] = ""
    rows = [
        ("wide/b/day.tsv", 1, "\t".join(base)),
        ("wide/b/day.tsv", 2, "\t".join(base[:39])),
        ("wide/b/day.tsv", 3, "\t".join(base + ["x"])),
    ]
    lines = spark.createDataFrame(rows, LINES)
    copied = {r.line_no: r.text for r in wl.rewrite_wide(lines).collect()}
    assert copied == {1: rows[0][2], 2: rows[1][2] + "\t"}
    cut = {r.line_no: r.text for r in wl.select_wide(lines).collect()}
    assert cut[1] == "f0\t007\tf14\t"
    assert [r.line_no for r in wl.over_wide_lines(lines).collect()] == [3]
    labelled = [("wide/b/day.tsv", 4, "\t".join(["1", "007"] + [""] * 12 + ["a", "b"] + [""] * 24))]
    ex = wl.wide_to_examples(spark.createDataFrame(labelled, LINES)).first()
    assert (ex.clicked, ex.int_feature_1, ex.categorical_feature_2, ex.categorical_feature_3) == (1, 7, "a", "b")


def test_example_tsv_round_trip(spark, scratch):
    # Values with tabs, quotes and line breaks are made up for this test.
    rows = [
        (1, "train", 1, 5, "plain", "US"),
        (2, "train", None, None, None, ""),
        (3, "eval", 0, -3, 'say "hi"', "a\tb"),
        (4, "eval", 1, 0, "two\nlines", "cr\r"),
        (5, "test", None, 7, " padded ", "DE"),
    ]
    df = spark.createDataFrame(rows, "example_id long, split string, clicked long, int_feature_1 long, categorical_feature_2 string, categorical_feature_3 string")
    path = os.path.join(scratch, "tsv")
    text_plans.write_example_tsv(df, path)
    expected = sorted(tuple(r) for r in text_plans.example_tsv_lines(df).collect())
    assert sorted(tuple(r) for r in text_plans.read_example_tsv(spark, path).collect()) == expected
    assert ("eval.tsv", '0\t-3\t"say ""hi"""\t"a\tb"') in expected
    assert ("test.tsv", "7\t padded \tDE") in expected
    assert ("train.tsv", "\t\t\t") in expected
    files = glob.glob(os.path.join(path, "file=train.tsv", "*.txt"))
    content = "".join(open(f).read() for f in files)
    assert "1\t5\tplain\tUS\n" in content
    fields = text_plans.text_files.read_tsv_fields(spark, path, 4).where(F.col("file") == "eval.tsv")
    assert sorted((r.f2, r.f3) for r in fields.collect()) == [("say \"hi\"", "a\tb"), ("two\nlines", "cr\r")]
