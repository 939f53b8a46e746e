"""Vocabulary fitting and encoding on a small labelled table with odd rows."""

from pyspark.sql import functions as F

from clicklab.operators import vocabulary as voc
from clicklab.operators.ordering import running_totals
from clicklab.plans import common

# Example rows made up for these tests.
SCHEMA = "example_id long, split string, clicked long, int_feature_1 long, categorical_feature_2 string, categorical_feature_3 string"

TRAIN = [
    (1, "train", 1, 5, "z1", "US"),
    (2, "train", 0, 0, "z1", "US"),
    (3, "train", 0, 1, "z1", "DE"),
    (4, "train", 1, 2, "z2", "DE"),
    (5, "train", 0, None, "z2", None),
    (6, "train", 0, 3, "z3", None),
    (7, "train", 1, -4, None, "FR"),
    # Rows whose label is unusable never count, though they would lift z3 and FR.
    (8, "train", None, 1, "z3", "FR"),
    (9, "train", 2, 1, "z3", "FR"),
    # Values with line breaks never enter the vocabulary; a trailing space is a different value.
    (10, "train", 0, 1, "a\nb", "z1 "),
    (11, "train", 1, 1, "a\nb", "\r"),
]
EVAL = [
    (20, "eval", 1, 7, "z2", "US"),
    (21, "eval", 0, 1, "z3", "FR"),
    (22, "eval", 0, 0, "z9", "DE"),
    (23, "eval", 0, 2, "z9", "DE"),
    (24, "eval", 0, 2, "z9", "DE"),
]


def examples(spark):
    return spark.createDataFrame(TRAIN + EVAL, SCHEMA)


def test_frequent_values_only_count_labelled_training_rows(spark):
    got = {(r.feature, r.value): r.frequency for r in voc.frequent_values(examples(spark), 2).collect()}
    assert got == {
        ("categorical_feature_2", "z1"): 3,
        ("categorical_feature_2", "z2"): 2,
        ("categorical_feature_3", "US"): 2,
        ("categorical_feature_3", "DE"): 2,
    }


def test_vocabulary_ids_break_ties_by_value_descending(spark):
    got = {(r.feature, r.value): r.id for r in voc.fit_vocabulary(examples(spark), 2).collect()}
    assert got == {
        ("categorical_feature_2", "z1"): 0,
        ("categorical_feature_2", "z2"): 1,
        ("categorical_feature_3", "US"): 0,
        ("categorical_feature_3", "DE"): 1,
    }


def test_encoding_uses_training_vocabulary_for_eval(spark):
    df = examples(spark)
    vocab = voc.fit_vocabulary(df, 2)
    enc = common.encode(common.labelled_rows(df), vocab)
    got = {r.example_id: (r.int_feature_1, r.categorical_feature_2_id, r.categorical_feature_3_id) for r in enc.collect()}
    assert got == {
        1: (5, 0, 0), 2: (0, 0, 0), 3: (1, 0, 1), 4: (2, 1, 1), 5: (-1, 1, -1), 6: (3, -1, -1), 7: (-4, -1, -1),
        10: (1, -1, -1), 11: (1, -1, -1),
        20: (7, 1, 0), 21: (1, -1, -1), 22: (0, -1, 1), 23: (2, -1, 1), 24: (2, -1, 1),
    }


def test_large_vocabulary_path_matches_broadcast_path(spark):
    df = examples(spark)
    vocab = voc.fit_vocabulary(df, 1)
    small = voc.encode_categoricals(common.with_int_default(df), vocab)
    split = voc.encode_categoricals(common.with_int_default(df), vocab, broadcast_rows=0, hot_rows=1)
    cols = ["example_id", "categorical_feature_2_id", "categorical_feature_3_id"]
    assert sorted(small.select(*cols).collect()) == sorted(split.select(*cols).collect())


def test_distributed_ranking_matches_window(spark):
    rows = [("f%d" % (i % 3), "v%03d" % i, (i * 7919) % 13) for i in range(300)]
    df = spark.createDataFrame(rows, "feature string, value string, frequency long").withColumn("_one", F.lit(1).cast("bigint"))
    order = [F.col("frequency").desc(), F.col("value").desc()]
    window = running_totals(df, ["feature"], order, ["_one"], ["rank"])
    sliced = running_totals(df, ["feature"], order, ["_one"], ["rank"], partitions=7, window_rows=0)
    a = {(r.feature, r.value): r.rank for r in window.collect()}
    b = {(r.feature, r.value): r.rank for r in sliced.collect()}
    assert a == b
    for f in ("f0", "f1", "f2"):
        assert sorted(v for (g, _), v in a.items() if g == f) == list(range(1, 101))


def test_approx_frequent_values_within_error(spark):
    rows = [(i, "train", 0, 0, "hot" if i % 3 == 0 else "v%d" % (i % 50), "x") for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = {(r.feature, r.value): r.frequency for r in voc.frequent_values(df, 40).collect()}
    approx = {(r.feature, r.value): r.frequency for r in voc.approx_frequent_values(df, 40, 0.01).collect()}
    e = 0.01 * 3000
    for key, f in exact.items():
        if f >= 40 + e:
            assert key in approx
    for key, est in approx.items():
        true = exact.get(key, 0)
        assert abs(est - true) <= e


def test_approx_vocabulary_size(spark):
    rows = [(i, "train", 1, 0, "v%d" % (i % 500), "" if i % 2 else None) for i in range(4000)]
    got = {r.feature: r.distinct_values for r in voc.approx_vocabulary_size(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert abs(got["categorical_feature_2"] - 500) <= 25
    assert got["categorical_feature_3"] == 0


def test_encode_from_saved_transform_checks_raw_schema(spark, scratch):
    import os

    import pytest

    from clicklab.plans.vocabulary import encode_from_saved
    from clicklab.sources import saved

    df = examples(spark)
    path = os.path.join(scratch, "transform")
    saved.save_transform(voc.fit_vocabulary(df, 2), path, 2)
    ok = encode_from_saved(spark, path, common.labelled_rows(df, ("eval",)))
    assert {r.example_id: r.categorical_feature_3_id for r in ok.collect()} == {20: 0, 21: -1, 22: 1, 23: 1, 24: 1}
    with pytest.raises(ValueError):
        encode_from_saved(spark, path, df.drop("categorical_feature_3"))
