"""Preprocessing functions of the user's own that may use statistics over all training rows.

A function takes a mapping of input columns and a ``Statistics`` object, and returns its output columns:

    def prepare(columns, statistics):
        x = columns["int_feature_1"]
        return {
            "centred": x - statistics.mean("int_feature_1"),
            "zone": statistics.vocabulary_id("categorical_feature_2", threshold=100),
        }

``fit`` calls it once to see which statistics it asks for, and computes all of them in a single scan of the
training rows.  The fitted function then treats any other rows alike, and its statistics can be saved and loaded
without the training rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from decimal import Context, Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab import session, spec
from clicklab.operators import vocabulary as voc
from clicklab.sources.json_files import read_json, write_json

_LOW = 2**32 - 1
_EXACT = Context(prec=80)
_SUMS = ["count", "total", "high_squares", "products", "low_squares", "least", "most"]


@dataclass
class Statistics:
    """Statistics that a function may ask for, by the name of an input column.

    Numbers must be of an integer type; nulls don't count.  Without training values they are null.
    """

    values: dict[str, dict[str, str]] = field(default_factory=dict)
    numbers: set[str] = field(default_factory=set)
    thresholds: dict[str, int] = field(default_factory=dict)

    def _number(self, column: str, kind: str, sql_type: str) -> Column:
        self.numbers.add(column)
        return F.lit(self.values.get(column, {}).get(kind)).cast(sql_type)

    def mean(self, column: str) -> Column:
        """Exact to 18 decimals, so that differences from it are right for numbers of any size."""
        return self._number(column, "mean", "decimal(38,18)")

    def deviation(self, column: str) -> Column:
        """Population standard deviation."""
        return self._number(column, "deviation", "double")

    def minimum(self, column: str) -> Column:
        return self._number(column, "minimum", "decimal(20,0)")

    def maximum(self, column: str) -> Column:
        return self._number(column, "maximum", "decimal(20,0)")

    def vocabulary_id(self, column: str, threshold: int = spec.DEFAULT_THRESHOLD) -> Column:
        """Id of the value among those of at least ``threshold`` training rows, most frequent first, or -1."""
        if self.thresholds.setdefault(column, threshold) != threshold:
            raise ValueError(f"{column} has one vocabulary, with a threshold of {self.thresholds[column]}")
        return F.col(spec.id_column(column))


UserFunction = Callable[[Mapping[str, Column], Statistics], dict[str, Column]]


@dataclass
class FittedFunction:
    """A user's function with its statistics."""

    function: UserFunction
    statistics: Statistics
    vocabulary: DataFrame

    def apply(self, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """The columns ``keep`` (default: none) and the function's output columns, for every row."""
        encoded = voc.encode_categoricals(rows, self.vocabulary, sorted(self.statistics.thresholds))
        found = self.function({c: encoded[c] for c in rows.columns}, self.statistics)
        return encoded.select(*(keep or []), *[column.alias(name) for name, column in found.items()])

    def save(self, path: str) -> None:
        """Write the statistics to a new folder."""
        known = {"values": self.statistics.values, "thresholds": self.statistics.thresholds}
        write_json(self.vocabulary.sparkSession, f"{path}/statistics", known)
        self.vocabulary.write.parquet(f"{path}/vocabulary")


def load(spark: SparkSession, path: str, function: UserFunction) -> FittedFunction:
    """The function with its saved statistics."""
    known = read_json(spark, f"{path}/statistics")
    return FittedFunction(function, Statistics(**known), spark.read.parquet(f"{path}/vocabulary"))


def fit(function: UserFunction, training: DataFrame) -> FittedFunction:
    """Compute everything the function asks for over the training rows."""
    asked = Statistics()
    function({c: training[c] for c in training.columns}, asked)

    def entry(column: str, value: Column, number: Column) -> Column:
        return F.struct(F.lit(column).alias("feature"), value.cast("string").alias("value"), number.cast("long").alias("number"))

    nothing = F.lit(None)
    entries = [entry(c, nothing, F.col(c)) for c in sorted(asked.numbers)]
    entries += [entry(c, F.coalesce(c, F.lit("")), nothing) for c in sorted(asked.thresholds)]
    spark = training.sparkSession
    path = session.new_work_dir(spark, "statistics")
    if entries:
        # Squares exceed every number type: their halves are summed apart and put together below.
        high, low = F.shiftright("number", 32), F.col("number").bitwiseAND(F.lit(_LOW))
        high, low = high.cast("decimal(20,0)"), low.cast("decimal(20,0)")
        sums = [
            F.count("number"),
            F.sum(F.col("number").cast("decimal(28,0)")),
            F.sum((high * high).cast("decimal(28,0)")),
            F.sum((high * low).cast("decimal(28,0)")),
            F.sum((low * low).cast("decimal(28,0)")),
            F.min("number"),
            F.max("number"),
        ]
        groups = training.select(F.inline(F.array(*entries))).groupBy("feature", "value")
        groups.agg(F.count("*").alias("frequency"), *[s.alias(n) for s, n in zip(sums, _SUMS)]).write.parquet(path)
        counted = spark.read.parquet(path)
        for row in counted.filter("value is null").collect():  # one row per number column
            asked.values[row["feature"]] = _summary(row)
        limit = F.coalesce(*[F.when(F.col("feature") == c, F.lit(t)) for c, t in asked.thresholds.items()], F.lit(0))
        frequent = counted.filter(F.col("value").isNotNull() & voc.vocabulary_candidate(F.col("value")))
        frequent = frequent.filter(F.col("frequency") >= limit).select("feature", "value", "frequency")
    else:
        frequent = spark.createDataFrame([], "feature string, value string, frequency long")
    return FittedFunction(function, asked, voc.rank_values(frequent))


def _summary(row: Any) -> dict[str, str]:
    """Mean, deviation and range from exact sums, as text that keeps all digits."""
    n, total = row["count"], int(row["total"] or 0)
    if not n:
        return {}
    squares = (int(row["high_squares"]) << 64) + (int(row["products"]) << 33) + int(row["low_squares"])
    mean = _EXACT.divide(Decimal(total), Decimal(n)).quantize(Decimal("1e-18"), context=_EXACT)
    deviation = _EXACT.divide(_EXACT.sqrt(Decimal(n * squares - total**2)), Decimal(n))
    return {"mean": str(mean), "deviation": str(float(deviation)), "minimum": str(row["least"]), "maximum": str(row["most"])}
