"""Wide files with a configurable column layout against a plain Python version."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from clicklab.plans import wide
from tests.test_registered_models import bucket

MOST = 2**63


def parse(text, integers, categoricals):
    """(reason, label, integers, categoricals) of one line."""
    fields = [f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f for f in re.sub(r"\r\Z", "", text).split("\t")]
    if len(fields) != 1 + integers + categoricals:
        return "field_count", None, None, None
    if not fields[0]:
        return "label_missing", None, None, None
    numbers = [-1 if not f else int(f) if re.fullmatch(r"-?[0-9]+", f) and -MOST <= int(f) < MOST else None for f in fields[: 1 + integers]]
    return ("bad_integer" if None in numbers else None), numbers[0], numbers[1:], fields[1 + integers :]


def expected(lines, integers, categoricals, threshold):
    kept = [(r.file, r.line_no, *parse(r.text, integers, categoricals)[1:]) for r in lines if not parse(r.text, integers, categoricals)[0]]
    ids = []
    for c in range(categoricals):
        counts = Counter(k[4][c] for k in kept if k[1] % 11 and k[4][c])
        frequent = sorted((v for v in counts if counts[v] >= threshold), key=lambda v: (counts[v], v.encode()), reverse=True)
        ids.append({v: i for i, v in enumerate(frequent)})
    return sorted(
        (f, n, "train" if n % 11 else "eval", y, x, [ids[c].get(v, -1) for c, v in enumerate(cats)]) for f, n, y, x, cats in kept
    )


def test_stored_wide_files(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = wide.preprocess_wide_files(spark, folder, threshold=5)
    lines = spark.read.parquet(f"{folder}/wide_lines.parquet").collect()
    assert sorted(map(tuple, found.collect())) == expected(lines, 13, 26, 5)


def test_other_layout_and_quarantine(spark, scratch):
    # Lines made up for this test: two integers and three categoricals.
    texts = ["1\t007\t\ta\tb\tc", '0\t-3\t4\t"a"\t\tb\r', "1\t1\t2\ta\tb", "\t1\t2\ta\tb\tc", "1\tx\t2\ta\tb\tc", "2\t1\t2\tb\tb\tc", ""]
    df = spark.createDataFrame([("w/day.tsv", i + 9, t) for i, t in enumerate(texts)], "file string, line_no long, text string")
    df.write.parquet(f"{scratch}/lines")
    columns = wide.column_layout(2, 3)
    got = wide.preprocess_wide_job(spark, [f"{scratch}/lines"], f"{scratch}/out", columns, threshold=1)
    rows = sorted(
        (r.file, r.line_no, r.split, r.clicked, [r[c] for c in columns.integers], [r[f"{c}_id"] for c in columns.categoricals])
        for r in got.collect()
    )
    assert rows == expected(df.collect(), 2, 3, 1) and len(rows) == 3
    assert sorted(r.position for r in got.filter("split = 'train'").collect()) == list(range(sum(r[2] == "train" for r in rows)))
    reasons = {r.line_no: r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert reasons == {i + 9: r for i, t in enumerate(texts) if (r := parse(t, 2, 3)[0])}


def test_model_with_crosses(spark, scratch):
    """Weights, metrics and scores of raw lines against a dense fit of the same inputs."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = spark.read.parquet(f"{folder}/wide_lines.parquet")
    encoded = wide.preprocess_wide_job(spark, [f"{folder}/wide_lines.parquet"], f"{scratch}/pre", wide.column_layout(13, 26), 5)
    crosses = ((14, 15), (1, 40), (2, 3, 16))
    weights = wide.train_wide_job(spark, f"{scratch}/pre", f"{scratch}/model", crosses, l2=20)

    def inputs(r):
        slots = [bucket(r[f"int_feature_{i}"]) for i in range(1, 14)]
        slots += [i % 10000 if (i := r[f"categorical_feature_{c}_id"]) >= 0 else None for c in range(14, 40)]
        for cross in crosses:
            members = [slots[m - 1] for m in cross]
            digest = hashlib.md5("|".join(map(str, members)).encode()).hexdigest()
            slots.append(None if None in members else int(digest[:15], 16) % 1_000_000)
        return [(0, 0), *[(i, s) for i, s in enumerate(slots, 1) if s is not None]]

    rows = [(r.split, r.file, r.line_no, r.clicked, inputs(r)) for r in encoded.collect() if r.clicked in (0, 1)]
    train = [r for r in rows if r[0] == "train"]
    keys = {k: i for i, k in enumerate(sorted({k for r in train for k in r[4]}))}
    x, y = np.zeros((len(train), len(keys))), np.array([r[3] for r in train])
    for i, r in enumerate(train):
        x[i, [keys[k] for k in r[4]]] = 1
    w = np.zeros(len(keys))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 20 * np.eye(len(keys)), x.T @ (p - y) + 20 * w)
    found = {(r.feature, r.slot): r.weight for r in weights.collect()}
    assert found == pytest.approx({k: w[i] for k, i in keys.items()}, abs=1e-8)

    logits = {(r[1], r[2]): sum(found.get(k, 0) for k in r[4]) for r in rows}
    scores = {(r.file, r.line_no): r.logit for r in wide.score_wide_lines(lines, f"{scratch}/model").collect()}
    assert {k: scores[k] for k in logits} == pytest.approx(logits, abs=1e-8)
    quality = spark.read.parquet(f"{scratch}/model/metrics").first()
    held = [(r[3], 1 / (1 + np.exp(-logits[r[1:3]]))) for r in rows if r[0] == "eval"]
    assert quality.rows == len(held) > 0
    assert quality.log_loss == pytest.approx(-np.mean([np.log(p if y else 1 - p) for y, p in held]))
