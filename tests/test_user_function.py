"""User functions with statistics over the training rows."""

import os
import statistics as st
from collections import Counter
from fractions import Fraction

import pytest

from clicklab.operators import user_function as uf
from clicklab.plans import examples

DATA = os.environ["TEST_DATA_DIR"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_examples(spark, scale):
    rows = spark.read.parquet(f"{DATA}/{scale}/ad_examples.parquet").filter("split <> 'test' and clicked in (0, 1)").collect()
    x = {id(r): -1 if r.int_feature_1 is None else r.int_feature_1 for r in rows}
    train = [x[id(r)] for r in rows if r.split == "train"]
    mean, low, high = Fraction(sum(train), len(train)), min(train), max(train)
    deviation = float(sum((v - mean) ** 2 for v in train) / len(train)) ** 0.5
    ids = {}
    for c in ("categorical_feature_2", "categorical_feature_3"):
        counts = Counter(r[c] or "" for r in rows if r.split == "train")
        kept = sorted([(n, v) for v, n in counts.items() if n >= 100 and v and "\n" not in v and "\r" not in v], reverse=True)
        ids[c] = {v: i for i, (_, v) in enumerate(kept)}
    want = sorted(
        (r.example_id, r.split, r.clicked, round(float(x[id(r)] - mean) / deviation, 9), round((x[id(r)] - low) / (high - low), 9))
        + tuple(ids[c].get(r[c], -1) for c in ids)
        for r in rows
    )
    found = examples.preprocess_with_user_function(spark, f"{DATA}/{scale}").collect()
    assert sorted((*r[:3], round(r.z_score, 9), round(r.min_max, 9), *r[5:]) for r in found) == want


def prepare(columns, statistics):
    return examples.scaled_features(columns, statistics) | {"doubled": columns["clicked"] * 2}


def frame(spark, numbers):
    schema = "clicked long, int_feature_1 long, categorical_feature_2 string, categorical_feature_3 string"
    return spark.createDataFrame([(1, n, "a", None) for n in numbers], schema)


@pytest.mark.parametrize("numbers", [[2**63 - 1, 2**63 - 2, 2**63 - 4], [-(2**63), 2**63 - 1, 0], [5, 5, 5], [-7]])
def test_numbers_of_any_size(spark, numbers):
    found = uf.fit(prepare, frame(spark, numbers)).apply(frame(spark, numbers)).collect()
    mean = Fraction(sum(numbers), len(numbers))
    deviation = st.pstdev(map(Fraction, numbers)) if len(set(numbers)) > 1 else None
    assert [r.z_score for r in found] == pytest.approx([float(n - mean) / deviation if deviation else 0 for n in numbers])
    assert [r.doubled for r in found] == [2] * len(numbers)


def test_no_training_rows(spark):
    [row] = uf.fit(prepare, frame(spark, [])).apply(frame(spark, [3])).collect()
    assert (row.z_score, row.min_max, row.categorical_feature_2_id) == (None, None, -1)


def test_all_statistics_take_one_scan(spark):
    from pyspark.sql import functions as F

    scanned = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        scanned.add(1)
        return n

    rows = frame(spark, range(50)).withColumn("int_feature_1", counted.asNondeterministic()("int_feature_1"))
    uf.fit(prepare, rows)
    assert scanned.value == 50


def test_one_threshold_per_column(spark):
    with pytest.raises(ValueError, match="one vocabulary"):
        uf.fit(lambda c, s: {"a": s.vocabulary_id("categorical_feature_2", 1), "b": s.vocabulary_id("categorical_feature_2", 2)}, frame(spark, [1]))
