"""The click model: indicator features, L2 logistic regression and scoring.

Features of one example are sparse indicators in fixed blocks (see
``clicklab.functions.features``) plus a constant bias input.  The fitted model is
kept as a weights table ``(block, slot, weight)``, the same form in which saved
models are stored, so scoring is a set of lookup joins with no model object on
the executors.

Objective: the sum over training rows of the log loss plus ``l2 / 2`` times the
squared norm of all weights, bias included (see ``clicklab.operators.logistic``
for the solver).  ``feature_vectors`` also builds MLlib sparse vectors of the
same layout for use with ``pyspark.ml`` estimators.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab import spec
from clicklab.functions import features as fx
from clicklab.operators import joins
from clicklab.operators.logistic import count_labels, fit_l2_logistic_path, full_newton_steps

BIAS = "bias"
BUCKET = "bucket"
CROSS = "cross"
WEIGHT_COLUMNS = ["block", "slot", "weight"]


@dataclass(frozen=True)
class FeatureLayout:
    """Block sizes of the model input."""

    boundaries: int = spec.DEFAULT_BOUNDARIES
    slots: int = spec.DEFAULT_SLOTS
    cross_buckets: int = spec.DEFAULT_CROSS_BUCKETS
    use_crosses: bool = False
    categoricals: tuple[str, ...] = spec.CATEGORICAL_FEATURES

    @property
    def buckets(self) -> int:
        return self.boundaries + 1

    @property
    def width(self) -> int:
        return fx.feature_width(
            self.boundaries, self.slots, len(self.categoricals), self.cross_buckets if self.use_crosses else None
        )

    def blocks(self) -> list[tuple[str, int]]:
        """(block name, size) in input order, bias first."""
        out = [(BIAS, 1), (BUCKET, self.buckets)] + [(c, self.slots) for c in self.categoricals]
        if self.use_crosses:
            out.append((CROSS, self.cross_buckets))
        return out

    def starts(self) -> list[int]:
        """The first model input of each block."""
        return list(accumulate((size for _, size in self.blocks()[:-1]), initial=0))


def slot_columns(encoded: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Add ``bucket``, ``slot_<k>`` per categorical and, with crosses, ``cross``.

    ``encoded`` has ``int_feature_1`` (defaults applied) and ``<categorical>_id``.
    """
    out = encoded.withColumn(BUCKET, fx.bucketize(F.col(spec.INT_FEATURES[0]), layout.boundaries))
    names = []
    for c in layout.categoricals:
        name = slot_name(c)
        names.append(name)
        out = out.withColumn(name, fx.categorical_slot(F.col(spec.id_column(c)), layout.slots))
    if layout.use_crosses:
        out = out.withColumn(CROSS, fx.cross_slot([F.col(n) for n in names], layout.cross_buckets))
    return out


def slot_name(categorical: str) -> str:
    """``categorical_feature_2`` -> ``slot_2``."""
    return "slot_" + categorical.rsplit("_", 1)[-1]


def active_indices(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Add ``active_indices`` (bias excluded) and ``width`` from slot columns."""
    cats = [F.col(slot_name(c)) for c in layout.categoricals]
    cross = F.col(CROSS) if layout.use_crosses else None
    idx = fx.active_indices(F.col(BUCKET), cats, cross, layout.boundaries, layout.slots)
    return df.withColumn("active_indices", idx).withColumn("width", F.lit(layout.width).cast("bigint"))


def _vector_stages(layout: FeatureLayout, output: str = "features"):
    """One-hot encoders with fixed block widths and the assembler behind them."""
    inputs = [BUCKET] + [slot_name(c) for c in layout.categoricals] + ([CROSS] if layout.use_crosses else [])
    sizes = [layout.buckets] + [layout.slots] * len(layout.categoricals) + ([layout.cross_buckets] if layout.use_crosses else [])
    idx_cols = [f"_{c}_idx" for c in inputs]
    vec_cols = [f"_{c}_vec" for c in inputs]
    encoder = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True, handleInvalid="error")
    assembler = VectorAssembler(inputCols=["_bias"] + vec_cols, outputCol=output)
    return inputs, sizes, idx_cols, encoder, assembler


def feature_vectors(df: DataFrame, layout: FeatureLayout, output: str = "features") -> DataFrame:
    """Add a sparse ``features`` vector: [bias, bucket block, categorical blocks, cross block].

    An inactive member is mapped to the extra index ``size`` of its block, which
    the encoder drops, so it sets nothing.  The encoders are fitted on one row
    holding those extra indices, so block widths never depend on the data.
    """
    spark = df.sparkSession
    inputs, sizes, idx_cols, encoder, assembler = _vector_stages(layout, output)
    staged = df.withColumn("_bias", F.lit(1.0))
    for c, size, ic in zip(inputs, sizes, idx_cols):
        staged = staged.withColumn(ic, F.coalesce(F.col(c), F.lit(size)).cast("double"))
    sizing = spark.createDataFrame([tuple(float(s) for s in sizes)], idx_cols)
    model = Pipeline(stages=[encoder]).fit(sizing)
    return assembler.transform(model.transform(staged))


def train_weights(
    training: DataFrame,
    layout: FeatureLayout,
    l2: float = spec.DEFAULT_L2,
    label: str = spec.LABEL,
    tol: float = 1e-13,
    weight: str | None = None,
) -> DataFrame:
    """Fit the L2 logistic model and return its weights table.

    ``training`` has slot columns (``slot_columns``) and a 0/1 label.  The table
    holds the bias and every (block, slot) active in some training row.  Model
    input index 0 is the bias; feature index i is input i + 1.
    """
    return train_weights_path(training, layout, [l2], label, tol, weight)[0]


def train_weights_path(
    training: DataFrame,
    layout: FeatureLayout,
    strengths: list[float],
    label: str = spec.LABEL,
    tol: float = 1e-13,
    weight: str | None = None,
    dense_limit: int = 512,
) -> list[DataFrame]:
    """Weights tables for several L2 strengths, sharing one pass of pattern building.

    With ``weight``, a row counts in the loss as that many identical rows.  Models
    with more than ``dense_limit`` active inputs outside the largest block are solved with conjugate gradients.
    """
    patterns = _patterns(training, layout, label, weight)
    # Each block (bias included) contributes at most one active input per row.
    keys, solutions = fit_l2_logistic_path(
        patterns, [float(x) for x in strengths], tol=tol, dense_limit=dense_limit, max_active=len(layout.blocks()),
        groups=layout.starts(),
    )
    return [weights_table(training.sparkSession, keys, w, layout) for w in solutions]


def weights_by_step(
    training: DataFrame, layout: FeatureLayout, l2: float = spec.DEFAULT_L2, label: str = spec.LABEL
) -> list[DataFrame]:
    """Weights tables after each full Newton step from zero, until the weights settle."""
    patterns = _patterns(training, layout, label, None)
    keys, after = full_newton_steps(patterns, float(l2), max_active=len(layout.blocks()), groups=layout.starts())
    return [weights_table(training.sparkSession, keys, w, layout) for w in after]


def _patterns(training: DataFrame, layout: FeatureLayout, label: str, weight: str | None) -> DataFrame:
    """Distinct sets of model inputs (0 is the bias) with their counts.

    Rows are counted by their slots, so that only the distinct ones get an array of inputs.
    """
    slots = [BUCKET, *map(slot_name, layout.categoricals), *([CROSS] if layout.use_crosses else [])]
    counted = active_indices(count_labels(training.groupBy(*slots), label, weight), layout)
    inputs = F.concat(F.array(F.lit(0).cast("bigint")), F.transform("active_indices", lambda x: x + 1))
    return counted.select(inputs.alias("indices"), F.col("pos").cast("double"), F.col("neg").cast("double"))


def weights_table(spark, keys: np.ndarray, weights: np.ndarray, layout: FeatureLayout) -> DataFrame:
    """Model input indices and weights as ``(block, slot, weight)`` rows.

    Bounded by the model width, not by the data.
    """
    block = np.empty(len(keys), dtype=object)
    slot = np.empty(len(keys), dtype=np.int64)
    start = 0
    for name, size in layout.blocks():
        inside = (keys >= start) & (keys < start + size)
        block[inside] = name
        slot[inside] = keys[inside] - start
        start += size
    frame = pd.DataFrame({"block": block, "slot": slot, "weight": weights})
    return spark.createDataFrame(frame, "block string, slot long, weight double")


def clean_weights(weights: DataFrame) -> DataFrame:
    """A stored weights table reduced to one row per (block, slot)."""
    return weights.select(*WEIGHT_COLUMNS).dropDuplicates(["block", "slot"])


def score(
    df: DataFrame,
    weights: DataFrame,
    layout: FeatureLayout,
    broadcast_rows: int = joins.BROADCAST_ROWS,
) -> DataFrame:
    """Add ``logit``, ``probability`` and ``predicted_class`` from a weights table.

    ``df`` has slot columns.  logit = bias + the weight of each active (block, slot);
    an inactive slot or one missing from the table adds 0.  Each block is a lookup
    join; blocks within ``broadcast_rows`` (counted) are broadcast.
    """
    weights = clean_weights(weights)
    sizes = {r["block"]: r["n"] for r in weights.groupBy("block").agg(F.count(F.lit(1)).alias("n")).collect()}
    bias_rows = weights.where((F.col("block") == BIAS) & (F.col("slot") == 0)).select("weight").collect()
    bias = float(bias_rows[0]["weight"]) if bias_rows else 0.0
    block_cols = [(BUCKET, BUCKET)] + [(c, slot_name(c)) for c in layout.categoricals]
    if layout.use_crosses:
        block_cols.append((CROSS, CROSS))
    out = df
    terms = []
    for i, (block, col) in enumerate(block_cols):
        table = weights.where(F.col("block") == block).select(F.col("slot").alias(f"_s{i}"), F.col("weight").alias(f"_w{i}"))
        if sizes.get(block, 0) <= broadcast_rows:
            table = F.broadcast(table)
        out = out.join(table, out[col].cast("bigint") == table[f"_s{i}"], "left").drop(f"_s{i}")
        terms.append(F.coalesce(F.col(f"_w{i}"), F.lit(0.0)))
    logit = F.lit(bias)
    for t in terms:
        logit = logit + t
    return with_prediction(out.withColumn("logit", logit).drop(*[f"_w{i}" for i in range(len(block_cols))]))


def with_prediction(df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``predicted_class`` to rows with a ``logit``."""
    return df.withColumn("probability", fx.sigmoid(F.col("logit"))).withColumn(
        "predicted_class", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("bigint")
    )
