"""Registered model queries on the stored tables against a brute-force NumPy solution.

Rows are encoded by the bundled SQL, the model is fitted by a dense Newton solve
and metrics are computed directly from their definitions.
"""

import bisect
import hashlib
import math
import os

import numpy as np
import pytest

from clicklab.plans import examples, modeling
from clicklab.plans.sql import statements
from tests.compare import data_dir, duck

SCALE = "sf0.001"
pytestmark = pytest.mark.skipif(not os.path.isdir(data_dir(SCALE)), reason="no tables")


def bucket(x):
    return sum(x >= b for b in (0.49, 0.99, 1.74, 2.865))


def cross(s2, s3):
    return int(hashlib.md5(f"{s2}|{s3}".encode()).hexdigest()[:15], 16) % 1_000_000


def features(x, id2, id3, crosses):
    act = [("bias", 0), ("bucket", bucket(x))]
    s2 = id2 % 10000 if id2 >= 0 else None
    s3 = id3 % 10000 if id3 >= 0 else None
    if s2 is not None:
        act.append(("categorical_feature_2", s2))
    if s3 is not None:
        act.append(("categorical_feature_3", s3))
    if crosses and s2 is not None and s3 is not None:
        act.append(("cross", cross(s2, s3)))
    return act


def newton(rows, l2, crosses=False):
    """rows: (label, x, id2, id3) -> {(block, slot): weight}."""
    acts = [features(x, a, b, crosses) for _, x, a, b in rows]
    keys = sorted({k for act in acts for k in act})
    pos = {k: i for i, k in enumerate(keys)}
    X = np.zeros((len(rows), len(keys)))
    for i, act in enumerate(acts):
        for k in act:
            X[i, pos[k]] = 1.0
    y = np.array([r[0] for r in rows], dtype=float)
    w = np.zeros(len(keys))
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ w))
        step = np.linalg.solve((X * (p * (1 - p))[:, None]).T @ X + l2 * np.eye(len(keys)), X.T @ (p - y) + l2 * w)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return dict(zip(keys, w))


def metric_values(scored):
    """scored: (label, p) -> dict of metrics from their definitions."""
    pos = [p for y, p in scored if y == 1]
    neg = [p for y, p in scored if y == 0]
    n = len(scored)
    def clip(p):
        return min(max(p, 1e-15), 1 - 1e-15)

    out = {"rows": n, "log_loss": -sum(y * math.log(clip(p)) + (1 - y) * math.log(1 - clip(p)) for y, p in scored) / n}
    srt = sorted(neg)
    out["auc"] = sum(bisect.bisect_left(srt, p) + 0.5 * (bisect.bisect_right(srt, p) - bisect.bisect_left(srt, p)) for p in pos) / (len(pos) * len(neg))
    pr, prev = 0.0, 0.0
    by_t = {}
    for y, p in scored:
        a = by_t.setdefault(p, [0, 0])
        a[0] += y
        a[1] += 1
    tp = cnt = 0
    for t in sorted(by_t, reverse=True):
        tp += by_t[t][0]
        cnt += by_t[t][1]
        r = tp / len(pos)
        pr += (r - prev) * tp / cnt
        prev = r
    out["pr_auc"] = pr
    hit = [(y, p) for y, p in scored if p > 0.5]
    out["accuracy"] = sum((p > 0.5) == (y == 1) for y, p in scored) / n
    out["precision"] = sum(y for y, _ in hit) / len(hit) if hit else None
    out["recall"] = sum(y for y, _ in hit) / len(pos)
    out["label_mean"] = len(pos) / n
    out["prediction_mean"] = sum(p for _, p in scored) / n
    return out


def encoded_rows(folder):
    con = duck(folder)
    sql = statements()["encode_categoricals"]
    return con.execute(f"select split, clicked, int_feature_1, categorical_feature_2_id, categorical_feature_3_id from ({sql})").fetchall()


def score(weights, x, id2, id3, crosses=False):
    z = sum(weights.get(k, 0.0) for k in features(x, id2, id3, crosses))
    return 1 / (1 + math.exp(-z))


@pytest.mark.parametrize("crosses", [False, True])
def test_train_classifier_weights(spark, crosses):
    folder = data_dir(SCALE)
    rows = [(c, x, a, b) for s, c, x, a, b in encoded_rows(folder) if s == "train"]
    ref = newton(rows, 60.0, crosses)
    fn = modeling.train_classifier_with_crosses if crosses else modeling.train_classifier
    got = {(r.block, r.slot): r.weight for r in fn(spark, folder).collect()}
    assert set(got) == set(ref)
    for k, v in ref.items():
        assert got[k] == pytest.approx(v, abs=1e-7)


def test_train_and_evaluate_and_tuning(spark):
    folder = data_dir(SCALE)
    rows = encoded_rows(folder)
    train = [(c, x, a, b) for s, c, x, a, b in rows if s == "train"]
    held = [(c, x, a, b) for s, c, x, a, b in rows if s == "eval"]
    tuned = {r.l2: r for r in modeling.tune_l2_strength(spark, folder).collect()}
    for l2 in (10, 60, 300):
        w = newton(train, float(l2))
        m = metric_values([(c, score(w, x, a, b)) for c, x, a, b in held])
        assert tuned[l2].log_loss == pytest.approx(m["log_loss"], abs=1e-7)
        assert tuned[l2].auc == pytest.approx(m["auc"], abs=1e-7)
        if l2 == 60:
            got = modeling.train_and_evaluate(spark, folder).first().asDict()
            for key, value in m.items():
                if value is None:
                    assert got[key] is None
                else:
                    assert got[key] == pytest.approx(value, abs=1e-7), key


def test_tuning_scores_rows_with_equal_features_once(spark, scratch, monkeypatch):
    rows = [(split, i % 3 // 2, i % 2, "ab"[i % 2], "x") for split in ("train", "eval") for i in range(600)]
    schema = "split string, clicked long, int_feature_1 long, categorical_feature_2 string, categorical_feature_3 string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/ad_examples.parquet")
    scored = []
    score_rows = modeling.score

    def counted_score(held, *args):
        scored.append(held.count())
        return score_rows(held, *args)

    monkeypatch.setattr(modeling, "score", counted_score)
    found = modeling.tune_l2_strength(spark, scratch, strengths=(10, 60)).collect()
    assert scored == [4, 4]  # two labels, two sets of features
    encoded = [(c, x, "ab".index(a), 0) for s, c, x, a, _ in rows if s == "eval"]
    for r in found:
        w = newton(encoded, float(r.l2))
        m = metric_values([(c, score(w, x, a, b)) for c, x, a, b in encoded])
        assert (r.log_loss, r.auc) == pytest.approx((m["log_loss"], m["auc"]), abs=1e-7)
    assert [r.l2 for r in found] == [10, 60]


def test_convergence_by_step(spark):
    folder = data_dir(SCALE)
    rows = encoded_rows(folder)
    w = newton([(c, x, a, b) for s, c, x, a, b in rows if s == "train"], 60.0)
    m = metric_values([(c, score(w, x, a, b)) for s, c, x, a, b in rows if s == "eval"])
    steps = modeling.training_convergence(spark, folder).sort("step").collect()
    assert [r.step for r in steps] == list(range(1, len(steps) + 1)) and 3 <= len(steps) <= 12
    assert (steps[-1].log_loss, steps[-1].auc) == pytest.approx((m["log_loss"], m["auc"]), abs=1e-7)
    assert abs(steps[0].log_loss - m["log_loss"]) > abs(steps[-2].log_loss - m["log_loss"])


def test_conjugate_gradient_path_on_stored_tables(spark):
    from clicklab.operators import vocabulary as voc
    from clicklab.operators.model import FeatureLayout, slot_columns, train_weights_path
    from clicklab.plans import common

    folder = data_dir(SCALE)
    rows = [(c, x, a, b) for s, c, x, a, b in encoded_rows(folder) if s == "train"]
    ref = newton(rows, 60.0, crosses=True)
    examples_df = common.examples(spark, folder)
    layout = FeatureLayout(use_crosses=True)
    train = slot_columns(common.encode(voc.training_rows(examples_df), voc.fit_vocabulary(examples_df)), layout)
    weights = train_weights_path(train, layout, [60.0], dense_limit=0)[0]
    got = {(r.block, r.slot): r.weight for r in weights.collect()}
    assert set(got) == set(ref)
    for k, v in ref.items():
        assert got[k] == pytest.approx(v, abs=1e-7)
