"""Streaming jobs over files that arrive in several steps, with restarts in between.

All rows here are made up for these tests.
"""

import os

from pyspark.sql import functions as F
from clicklab.operators.model import FeatureLayout
from clicklab.operators.vocabulary import frequent_values
from clicklab.plans import common, modeling
from clicklab.streaming import jobs

LINES = "line_id long, file string, line_no long, text string"


def land(spark, rows, schema, folder, name):
    """Add one file of rows to a landing folder (``name`` only labels the step)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_report_header_may_arrive_after_data(spark, scratch):
    src = os.path.join(scratch, "src")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    land(spark, [(2, "reports/b1/train_report.txt", 2, "11 3 2"), (3, "reports/b1/train_report.txt", 3, "12 4 0")], LINES, src, "a")
    assert jobs.prepare_reports_stream(spark, src, out, ckpt).count() == 0
    land(spark, [(1, "reports/b1/train_report.txt", 1, "zone_id impressions conversions geo"),
                 (4, "reports/b1/train_report.txt", 4, "13 5 1")], LINES, src, "b")
    got = sorted(tuple(r) for r in jobs.prepare_reports_stream(spark, src, out, ckpt).collect())
    assert got == []
    land(spark, [(5, "reports/b2/train_report.txt", 1, "zone_id impressions conversions geo"),
                 (6, "reports/b2/train_report.txt", 2, "21 1 1 US"), (7, "reports/b1/train_report.txt", 5, "14 6 0 DE")], LINES, src, "c")
    got = sorted(tuple(r) for r in jobs.prepare_reports_stream(spark, src, out, ckpt).collect())
    assert got == sorted([("prepared/b1/train.tsv", "0\t6\t14\tDE"), ("prepared/b2/train.tsv", "1\t1\t21\tUS")])
    reasons = sorted(r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect())
    assert reasons == ["field_count", "field_count", "field_count"]


def test_frequent_values_and_metrics_streams(spark, scratch):
    schema = "example_id long, split string, clicked long, int_feature_1 long, categorical_feature_2 string, categorical_feature_3 string, logged_at timestamp"
    src = os.path.join(scratch, "src")
    rows = [(i, "train", i % 2, 1, "z%d" % (i % 3), "US", None) for i in range(30)]
    land(spark, rows[:12], schema, src, "a")
    land(spark, rows[12:], schema, src, "b")
    got = {(r.feature, r.value): r.frequency for r in jobs.frequent_values_stream(
        spark, src, os.path.join(scratch, "fv"), os.path.join(scratch, "fvc"), threshold=10, max_files_per_trigger=1).collect()}
    assert got == {("categorical_feature_2", "z0"): 10, ("categorical_feature_2", "z1"): 10,
                   ("categorical_feature_2", "z2"): 10, ("categorical_feature_3", "US"): 30}
    scored = os.path.join(scratch, "scored")
    srows = [("m%d" % (i % 2), i, i % 2, round((i % 10) / 10, 1)) for i in range(40)]
    land(spark, srows[:25], "model_id string, example_id long, clicked long, probability double", scored, "a")
    land(spark, srows[25:], "model_id string, example_id long, clicked long, probability double", scored, "b")
    m = jobs.model_metrics_stream(spark, scored, os.path.join(scratch, "m"), os.path.join(scratch, "mc"), max_files_per_trigger=1)
    assert sorted(r.rows for r in m.collect()) == [20, 20]
    assert m.where(F.col("model_id") == "m0").first().auc is None


EXAMPLES = "example_id long, split string, clicked long, int_feature_1 long, categorical_feature_2 string, categorical_feature_3 string, logged_at timestamp"
VOCABULARY = [("categorical_feature_2", f"z{i}", 100 - i, i) for i in range(3)] + [("categorical_feature_3", "US", 9, 0)]
WEIGHTS = [("bias", 0, -1.0), ("bucket", 2, 0.5), ("categorical_feature_2", 1, 0.25), ("categorical_feature_3", 0, 2.0)]


def example_rows():
    return [(i, ("train", "eval", "test")[i % 3], i % 2, i % 7, f"z{i % 5}", "US" if i % 4 else None, None) for i in range(60)]


def restarted(spark, scratch, rows, schema, run):
    """Run a job on one file, stop it, add a file and start it again; then once more without a new file."""
    src, out, checkpoint = (os.path.join(scratch, name) for name in ("src", "out", "checkpoint"))
    land(spark, rows[:25], schema, src, "a")
    first = run(src, out, checkpoint).count()
    land(spark, rows[25:], schema, src, "b")
    found = sorted(map(repr, run(src, out, checkpoint).collect()))
    assert sorted(map(repr, run(src, out, checkpoint).collect())) == found
    return first, found


def test_encoding_and_scoring_resume(spark, scratch):
    vocabulary = spark.createDataFrame(VOCABULARY, "feature string, value string, frequency long, id long")
    weights = spark.createDataFrame(WEIGHTS, "block string, slot long, weight double")
    batch = spark.createDataFrame(example_rows(), EXAMPLES)

    def encode(src, out, checkpoint):
        return jobs.encode_examples_stream(spark, src, vocabulary, out, checkpoint)

    first, found = restarted(spark, scratch + "/encode", example_rows(), EXAMPLES, encode)
    assert first == 25
    assert found == sorted(map(repr, common.encode(batch, vocabulary).select(*common.EXAMPLE_OUT).collect()))

    def score(src, out, checkpoint):
        return jobs.score_examples_stream(spark, src, vocabulary, weights, out, checkpoint)

    first, found = restarted(spark, scratch + "/score", example_rows(), EXAMPLES, score)
    want = modeling.score_rows(batch.where("split = 'test'"), vocabulary, weights, FeatureLayout())
    assert first == 8
    assert found == sorted(map(repr, want.select("example_id", *jobs.SCORE_OUT).collect()))
