"""The L2 logistic solver against a direct Newton solve, and scoring from a weights table."""

import numpy as np
import pytest
from clicklab.operators.model import FeatureLayout, score, slot_columns, train_weights

SCHEMA = "clicked long, int_feature_1 long, categorical_feature_2_id long, categorical_feature_3_id long"


def synthetic(n=3000, seed=3):
    rng = np.random.default_rng(seed)
    c2 = rng.integers(-1, 30, n)
    c3 = rng.integers(-1, 6, n)
    x = rng.integers(-2, 6, n)
    logit = -1.0 + 0.08 * (c2 % 7) - 0.3 * (c3 == 2) + 0.2 * (x > 2)
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    return [(int(a), int(b), int(c), int(d)) for a, b, c, d in zip(y, x, c2, c3)]


def newton_reference(rows, l2, layout):
    keys = {}
    data = []
    for y, x, c2, c3 in rows:
        b = sum(x >= t for t in (0.49, 0.99, 1.74, 2.865))
        act = [0, 1 + b]
        if c2 >= 0:
            act.append(1 + 5 + c2 % layout.slots)
        if c3 >= 0:
            act.append(1 + 5 + layout.slots + c3 % layout.slots)
        data.append((y, act))
        for a in act:
            keys.setdefault(a, len(keys))
    X = np.zeros((len(rows), len(keys)))
    yv = np.zeros(len(rows))
    for i, (y, act) in enumerate(data):
        yv[i] = y
        for a in act:
            X[i, keys[a]] = 1.0
    w = np.zeros(len(keys))
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (p - yv) + l2 * w
        H = (X * (p * (1 - p))[:, None]).T @ X + l2 * np.eye(len(keys))
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-15:
            break
    return {k: w[i] for k, i in keys.items()}


def as_index(row, layout):
    starts = {"bias": 0, "bucket": 1, "categorical_feature_2": 6, "categorical_feature_3": 6 + layout.slots}
    return starts[row.block] + row.slot


@pytest.mark.parametrize("l2", [60.0, 1.0])
def test_weights_match_newton(spark, l2):
    layout = FeatureLayout(slots=16)
    rows = synthetic()
    df = spark.createDataFrame(rows, SCHEMA)
    weights = train_weights(slot_columns(df, layout), layout, l2)
    ref = newton_reference(rows, l2, layout)
    got = {as_index(r, layout): r.weight for r in weights.collect()}
    assert set(got) == set(ref)
    for k, v in ref.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_scoring_adds_known_weights(spark):
    layout = FeatureLayout(slots=10)
    weights = spark.createDataFrame(
        [("bias", 0, -1.0), ("bucket", 4, 0.5), ("categorical_feature_2", 3, 0.25), ("categorical_feature_3", 1, 2.0),
         ("bucket", 4, 0.5)],
        "block string, slot long, weight double",
    )
    rows = spark.createDataFrame([(0, 5, 13, 1), (0, 0, -1, 7)], SCHEMA)
    got = [r for r in score(slot_columns(rows, layout), weights, layout).orderBy("int_feature_1").collect()]
    assert got[0].logit == pytest.approx(-1.0)
    assert got[1].logit == pytest.approx(-1.0 + 0.5 + 0.25 + 2.0)
    assert got[1].predicted_class == 1 and got[0].predicted_class == 0


def _repeated_patterns(spark, times):
    rows = [([i % 5, 5 + i % 7], float((i * 7) % 4 + 1), float((i * 3) % 5 + 1)) for i in range(60)]
    return spark.createDataFrame([(x, p * times, n * times) for x, p, n in rows], "indices array<int>, pos double, neg double")


def _pair_patterns(spark, first=60, second=6, seed=4):
    """Rows with a bias, a slot of a large feature, one of a small feature and one for the pair of them."""
    rng = np.random.default_rng(seed)
    rows = []
    for a in range(first):
        for b in rng.choice(second, 3, replace=False).tolist():
            pair = [10_000 + a * second + b] if a % 5 else []
            rows.append(([0, 1 + b, 100 + a, *pair], float(rng.integers(0, 40)), float(rng.integers(1, 90))))
    return spark.createDataFrame(rows, "indices array<long>, pos double, neg double")
