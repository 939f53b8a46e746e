"""Learned boundaries, exact samples, saved daily counts and metric intervals."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from clicklab.operators import summaries
from clicklab.operators.ordering import exact_sample
from clicklab.plans import modeling
from clicklab.plans import vocabulary as plans

DATA = os.environ["TEST_DATA_DIR"]


def test_boundaries_of_an_empty_column(spark):
    rows = spark.createDataFrame([(2**62, None), (-5, None), (0, None)], "a long, b long")
    found = summaries.learned_boundaries(rows, ["a", "b"], boundaries=2).collect()
    assert [tuple(r) for r in found] == [("a", 1, -5), ("a", 2, 0)]


@pytest.mark.parametrize("rows", [0, 1, 777, 5000, 9000])
def test_sample_has_exactly_so_many_rows(spark, rows):
    df = spark.range(5000)
    sample = sorted(r.id for r in exact_sample(df, [F.col("id")], rows, seed=1, buckets=64).collect())
    assert len(set(sample)) == min(rows, 5000)
    other = exact_sample(df.repartition(3), [F.col("id")], rows, seed=1, buckets=64).collect()
    assert sorted(r.id for r in other) == sample
    if rows == 777:
        assert abs(sum(sample) / 777 - 2500) < 300
        assert sample != sorted(r.id for r in exact_sample(df, [F.col("id")], rows, seed=2).collect())


def test_sampled_evaluation(spark):
    folder = f"{DATA}/sf0.001"
    assert modeling.evaluate_on_sample(spark, folder, rows=50).first()["rows"] == 50
    every = modeling.evaluate_saved_model(spark, folder).first()
    assert tuple(modeling.evaluate_on_sample(spark, folder).first()) == pytest.approx(tuple(every))


def test_counts_of_late_rows_are_added(spark, scratch):
    schema = "split string, clicked long, logged_at timestamp, categorical_feature_2 string, categorical_feature_3 string"

    def rows(day, value, n):
        return [("train", 1, dt.datetime(2026, 3, day, 12), value, None)] * n

    plans.save_daily_counts(spark.createDataFrame(rows(1, "a", 2) + rows(2, "b", 3) + rows(9, None, 1), schema), f"{scratch}/counts")
    plans.save_daily_counts(spark.createDataFrame(rows(1, "a", 2), schema), f"{scratch}/counts")
    found = plans.vocabulary_of_days(spark, f"{scratch}/counts", dt.date(2026, 3, 1), dt.date(2026, 3, 2), threshold=3)
    assert sorted((r.value, r.frequency, r.id) for r in found.collect()) == [("a", 4, 0), ("b", 3, 1)]
