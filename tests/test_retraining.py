"""Retraining, promotion and the weekly backtest against brute-force fits."""

import datetime as dt
import threading
from collections import Counter

import pytest

from clicklab.plans import modeling, retraining
from tests.compare import data_dir
from tests.test_registered_models import metric_values, newton, score

SCALE = "sf0.001"


def vocabulary(rows, column, threshold):
    counts = Counter(r[column] for r in rows if r[column] and not set(r[column]) & set("\r\n"))
    frequent = sorted((v for v in counts if counts[v] >= threshold), key=lambda v: (counts[v], v.encode()), reverse=True)
    return {v: i for i, v in enumerate(frequent)}


def test_backtest_trains_on_earlier_weeks_only(spark):
    rows = spark.read.parquet(f"{data_dir(SCALE)}/ad_examples.parquet").filter("split != 'test' and clicked in (0, 1)").collect()
    weeks = {}
    for r in rows:
        day = r.logged_at.date()
        weeks.setdefault(day - dt.timedelta(days=day.weekday()), []).append(r)
    found = {r.week_start: r for r in retraining.backtest_weekly_retraining(spark, data_dir(SCALE)).collect()}
    assert sorted(found) == sorted(weeks)[1:]
    for week, result in found.items():
        past = [r for w in weeks if w < week for r in weeks[w]]
        ids = [vocabulary(past, f"categorical_feature_{c}", 100) for c in (2, 3)]

        def encoded(r):
            number = -1 if r.int_feature_1 is None else r.int_feature_1
            return number, ids[0].get(r.categorical_feature_2, -1), ids[1].get(r.categorical_feature_3, -1)

        weights = newton([(r.clicked, *encoded(r)) for r in past], 60.0)
        expected = metric_values([(r.clicked, score(weights, *encoded(r))) for r in weeks[week]])
        assert (result.train_rows, result.rows) == (len(past), len(weeks[week]))
        assert result.log_loss == pytest.approx(expected["log_loss"], abs=1e-7)
        assert result.auc == pytest.approx(expected["auc"], abs=1e-3)


def test_backtest_works_on_several_weeks_at_once(spark, scratch, monkeypatch):
    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    # The value "b" is frequent only with the first two weeks together, "late" only in the last.
    values = [["a"] * 6 + ["b"] * 3, ["a"] * 6 + ["b"] * 3, ["a", "b"] * 5, ["late"] * 9 + ["b"]]
    rows = [
        ("train", i % 3 // 2, i, value, None, start + dt.timedelta(weeks=week))
        for week, found in enumerate(values)
        for i, value in enumerate(found)
    ]
    schema = "split string, clicked long, int_feature_1 long, categorical_feature_2 string, categorical_feature_3 string, logged_at timestamp"
    together = threading.Barrier(3, timeout=60)
    vocabularies = {}
    fit = retraining.fitted_model

    def fitted_together(past, *args, **kwargs):
        together.wait()  # an error unless all three models are being made at the same time
        vocab, weights = fit(past, *args, **kwargs)
        vocabularies[past.distinct().agg({"week": "max"}).first()[0]] = [tuple(r) for r in vocab.sort("id").collect()]
        return vocab, weights

    monkeypatch.setattr(retraining, "fitted_model", fitted_together)
    found = retraining.backtest_weekly_job(spark.createDataFrame(rows, schema), f"{scratch}/weeks", threshold=6).collect()
    assert [(r.week_start, r.train_rows, r.rows) for r in found] == [
        (dt.date(2026, 3, 9), 9, 9), (dt.date(2026, 3, 16), 18, 10), (dt.date(2026, 3, 23), 28, 10)
    ]
    name = "categorical_feature_2"
    assert vocabularies == {
        dt.date(2026, 3, 2): [(name, "a", 6, 0)],
        dt.date(2026, 3, 9): [(name, "a", 12, 0), (name, "b", 6, 1)],
        dt.date(2026, 3, 16): [(name, "a", 17, 0), (name, "b", 11, 1)],
    }


def test_only_a_better_model_is_promoted(spark, scratch):
    examples = spark.read.parquet(f"{data_dir(SCALE)}/ad_examples.parquet")
    registry = f"{scratch}/in_use"
    assert retraining.model_in_use(spark, registry) is None

    first = retraining.retrain_and_promote_job(examples, registry, f"{scratch}/a").collect()
    assert [(r.model, r.promoted) for r in first] == [("new", True)]
    in_use = retraining.model_in_use(spark, registry)
    assert in_use[1] == f"{scratch}/a/model/weights"
    trained = modeling.train_and_evaluate(spark, data_dir(SCALE)).first()
    assert (first[0].rows, first[0].log_loss) == (trained.rows, pytest.approx(trained.log_loss, abs=1e-9))

    # Penalised into predicting almost nothing: worse than the model in use, which stays.
    worse = {r.model: r for r in retraining.retrain_and_promote_job(examples, registry, f"{scratch}/b", l2=1e6).collect()}
    assert worse["new"].log_loss > worse["saved"].log_loss
    assert (worse["new"].promoted, worse["saved"].promoted) == (False, True)
    assert retraining.model_in_use(spark, registry) == in_use

    # No eval rows: nothing to compare, so the model in use stays.
    unseen = retraining.retrain_and_promote_job(examples.filter("split = 'train'"), registry, f"{scratch}/c").collect()
    assert {(r.model, r.rows, r.log_loss, r.promoted) for r in unseen} == {("new", 0, None, False), ("saved", 0, None, True)}
    assert retraining.model_in_use(spark, registry) == in_use
