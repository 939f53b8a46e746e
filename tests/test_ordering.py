"""Seeded random positions."""

from pyspark.sql import functions as F

from clicklab.operators.ordering import random_positions


def test_positions_are_a_seeded_permutation(spark):
    df = spark.createDataFrame([(i % 10, "a" if i % 2 else "b", i) for i in range(500)], "v long, g string, k long")
    one = random_positions(df, [F.col("k")], seed=1, buckets=32)
    again = random_positions(df, [F.col("k")], seed=1, buckets=32)
    other = random_positions(df, [F.col("k")], seed=2, buckets=32)
    a = {r.k: r.position for r in one.collect()}
    assert sorted(a.values()) == list(range(500))
    assert a == {r.k: r.position for r in again.collect()}
    assert a != {r.k: r.position for r in other.collect()}
    assert [k for k, _ in sorted(a.items(), key=lambda kv: kv[1])] != list(range(500))


def test_positions_within_groups(spark):
    df = spark.createDataFrame([("a" if i % 3 else "b", i) for i in range(300)], "g string, k long")
    out = random_positions(df, [F.col("k")], seed=9, by=["g"])
    for g, n in (("a", 200), ("b", 100)):
        assert sorted(r.position for r in out.where(F.col("g") == g).collect()) == list(range(n))
