"""Buckets, slots, hashed crosses and assembled indices."""

from pyspark.sql import functions as F

from clicklab.functions import features as fx
from clicklab.operators.model import FeatureLayout, active_indices, slot_columns


def test_buckets_are_left_closed(spark):
    df = spark.createDataFrame([(v,) for v in (-5, -1, 0, 1, 2, 3, 4, 10**12)], "int_feature_1 long")
    got = {r.int_feature_1: r.b for r in df.select("int_feature_1", fx.bucketize(F.col("int_feature_1")).alias("b")).collect()}
    assert got == {-5: 0, -1: 0, 0: 0, 1: 2, 2: 3, 3: 4, 4: 4, 10**12: 4}
    assert fx.bucket_boundaries() == [0.49, 0.99, 1.74, 2.865]


def test_slots_crosses_and_indices(spark):
    rows = [(1, 5, 0, 0), (2, 1, 0, 1), (3, -3, 10003, 7), (4, 0, 1, -1)]
    df = spark.createDataFrame(rows, "example_id long, int_feature_1 long, categorical_feature_2_id long, categorical_feature_3_id long")
    layout = FeatureLayout(use_crosses=True)
    out = active_indices(slot_columns(df, layout), layout)
    got = {r.example_id: (r.slot_2, r.slot_3, r.cross, list(r.active_indices), r.width) for r in out.collect()}
    assert got[1] == (0, 0, 205203, [4, 5, 10005, 225208], 1020005)
    assert got[2] == (0, 1, 96096, [2, 5, 10006, 116101], 1020005)
    assert got[3] == (3, 7, 694914, [0, 8, 10012, 714919], 1020005)
    assert got[4] == (1, None, None, [0, 6], 1020005)
    plain = FeatureLayout()
    no_cross = active_indices(slot_columns(df, plain), plain)
    assert {r.example_id: list(r.active_indices) for r in no_cross.collect()}[1] == [4, 5, 10005]
    assert no_cross.first().width == 20005


def test_inactive_slot_is_never_the_last_slot(spark):
    df = spark.createDataFrame([(-1,)], "i long")
    assert df.select(fx.categorical_slot(F.col("i"), 16).alias("s")).first().s is None


def test_mllib_vectors_match_active_indices(spark):
    from clicklab.operators.model import feature_vectors

    rows = [(1, 5, 0, 0), (2, 1, 3, -1), (3, 0, -1, -1)]
    df = spark.createDataFrame(rows, "example_id long, int_feature_1 long, categorical_feature_2_id long, categorical_feature_3_id long")
    layout = FeatureLayout(slots=8)
    staged = active_indices(slot_columns(df, layout), layout)
    out = feature_vectors(staged, layout).select("example_id", "active_indices", "features").collect()
    for r in out:
        assert r.features.size == 1 + layout.width
        assert list(r.features.indices) == [0] + [i + 1 for i in r.active_indices]
        assert set(r.features.values) == {1.0}
