"""Lines, values and JSON that look right at first sight.  All rows are made up for the tests."""

from pyspark.sql import functions as F

from clicklab.functions import text as tx
from clicklab.sources import  wide_lines

LINE = "file string, line_no long, text string"


def test_integers_end_with_a_digit(spark):
    values = ["1", "-12", "1\r", "5\n", "", "9223372036854775808", "+1"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    got = [r[0] for r in df.sort("i").select(tx.parse_integer(F.col("v"))).collect()]
    assert got == [1, -12, None, None, None, None, None]


def test_wide_lines_become_examples_or_are_listed(spark):
    wide = ["1"] + ["7"] * 13 + ["z", "g\r"]
    rows = [("w", 1, "\t".join(wide)), ("w", 2, "\t".join(["x", *wide[1:]])), ("w", 3, "\t".join(wide * 3))]
    df = spark.createDataFrame(rows, LINE)
    assert [r.categorical_feature_3 for r in wide_lines.wide_to_examples(df).collect()] == ["g"]
    assert {r.line_no: r.reason for r in wide_lines.rejected_wide_examples(df).collect()} == {2: "bad_integer", 3: "field_count"}
