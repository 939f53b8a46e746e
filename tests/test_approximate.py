"""Approximate vocabulary queries against exact counts on the stored tables."""

import os

import pytest

from clicklab.plans import vocabulary
from tests.compare import data_dir, duck

EXACT = """
with t as (select * from ad_examples where split = 'train' and clicked in (0, 1)),
v as (
    select 'categorical_feature_2' as feature, coalesce(categorical_feature_2, '') as value from t
    union all select 'categorical_feature_3', coalesce(categorical_feature_3, '') from t
)
select feature, value, count(*) as f from v group by feature, value
"""
SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_frequent_values_bounds(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    exact = {(f, v): n for f, v, n in con.execute(EXACT).fetchall()}
    n_train = con.execute("select count(*) from ad_examples where split = 'train' and clicked in (0, 1)").fetchone()[0]
    e = 0.001 * n_train
    got = {(r.feature, r.value): r.frequency for r in vocabulary.approx_frequent_values(spark, folder).collect()}
    for key, f in exact.items():
        usable = key[1] != "" and "\n" not in key[1] and "\r" not in key[1]
        if usable and f >= 100 + e:
            assert key in got
    for key, est in got.items():
        f = exact.get(key, 0)
        assert f >= 100 - e
        assert abs(est - f) <= e
        assert key[1] != "" and "\n" not in key[1] and "\r" not in key[1]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_vocabulary_size_bounds(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    exact = dict(con.execute(f"select feature, count(distinct value) from ({EXACT}) where value <> '' group by feature").fetchall())
    got = {r.feature: r.distinct_values for r in vocabulary.approx_vocabulary_size(spark, folder).collect()}
    for feature, d in exact.items():
        assert abs(got[feature] - d) <= 0.05 * d
