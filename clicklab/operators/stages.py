"""The preprocessing steps as ``pyspark.ml`` stages, for users who compose their own.

``Pipeline(stages=[FillDefaults(), VocabularyEncoder(threshold=100), SlotFeatures()])``
fits the vocabulary on the DataFrame given to ``fit`` (pass the labelled training
rows) and applies it unchanged to any DataFrame given to ``transform``.  Users add
stages of their own before or after.  A fitted pipeline saves and loads with the
usual ``PipelineModel`` persistence; the vocabulary is stored as parquet.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab import spec
from clicklab.operators import examples as ex
from clicklab.operators import vocabulary as voc
from clicklab.operators.model import FeatureLayout, active_indices, slot_columns


class _ExampleColumns(Params):
    integers = Param(Params._dummy(), "integers", "integer feature columns", typeConverter=TypeConverters.toListString)
    categoricals = Param(
        Params._dummy(), "categoricals", "categorical feature columns", typeConverter=TypeConverters.toListString
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(integers=list(spec.INT_FEATURES), categoricals=list(spec.CATEGORICAL_FEATURES))


class FillDefaults(Transformer, _ExampleColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Missing integers become -1 and missing categoricals ''; other columns are untouched."""

    @keyword_only
    def __init__(self, *, integers: list[str] | None = None, categoricals: list[str] | None = None) -> None:
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return ex.fill_defaults(dataset, self.getOrDefault("integers"), self.getOrDefault("categoricals"))


class _VocabularyParams(_ExampleColumns):
    threshold = Param(Params._dummy(), "threshold", "minimum count of a kept value", typeConverter=TypeConverters.toInt)
    labelCol = Param(Params._dummy(), "labelCol", "label column; rows count when it is 0 or 1", typeConverter=TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(threshold=spec.DEFAULT_THRESHOLD, labelCol=spec.LABEL)


class VocabularyEncoder(Estimator, _VocabularyParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns one vocabulary per categorical column from labelled rows.

    Values with at least ``threshold`` rows are kept, numbered from 0 by count
    descending, then value descending; '' and values with line breaks never are.
    """

    @keyword_only
    def __init__(
        self,
        *,
        threshold: int | None = None,
        categoricals: list[str] | None = None,
        labelCol: str | None = None,
    ) -> None:
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "VocabularyEncoderModel":
        label = self.getOrDefault("labelCol")
        cats = self.getOrDefault("categoricals")
        rows = dataset.where(F.coalesce(F.col(label).isin(0, 1), F.lit(False)))
        counts = voc.value_counts(rows, cats).where(F.col("frequency") >= self.getOrDefault("threshold"))
        model = VocabularyEncoderModel(voc.rank_values(counts))
        return self._copyValues(model)


class VocabularyEncoderModel(Model, _VocabularyParams, MLReadable, MLWritable):
    """Adds ``<column>_id`` for each categorical column: its vocabulary id, or -1."""

    def __init__(self, vocabulary: DataFrame | None = None) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return voc.encode_categoricals(dataset, voc.clean_vocabulary(self.vocabulary), self.getOrDefault("categoricals"))

    def write(self) -> MLWriter:
        return _VocabularyModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _VocabularyModelReader()


class _VocabularyModelWriter(MLWriter):
    def __init__(self, instance: VocabularyEncoderModel) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.vocabulary.select(*voc.VOCAB_COLUMNS).write.mode("overwrite").parquet(f"{path}/vocabulary")


class _VocabularyModelReader(MLReader):
    def load(self, path: str) -> VocabularyEncoderModel:
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model = VocabularyEncoderModel(spark.read.parquet(f"{path}/vocabulary"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class SlotFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``bucket``, ``slot_<k>``, optionally ``cross``, and ``active_indices`` with ``width``.

    Input: the integer feature (defaults applied) and ``<categorical>_id`` columns.
    """

    boundaries = Param(Params._dummy(), "boundaries", "number of bucket boundaries", typeConverter=TypeConverters.toInt)
    slots = Param(Params._dummy(), "slots", "indicator slots per categorical", typeConverter=TypeConverters.toInt)
    crossBuckets = Param(Params._dummy(), "crossBuckets", "slots of the hashed cross", typeConverter=TypeConverters.toInt)
    useCrosses = Param(Params._dummy(), "useCrosses", "add the hashed cross", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(
        self,
        *,
        boundaries: int | None = None,
        slots: int | None = None,
        crossBuckets: int | None = None,
        useCrosses: bool | None = None,
    ) -> None:
        super().__init__()
        self._setDefault(
            boundaries=spec.DEFAULT_BOUNDARIES, slots=spec.DEFAULT_SLOTS,
            crossBuckets=spec.DEFAULT_CROSS_BUCKETS, useCrosses=False,
        )
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def layout(self) -> FeatureLayout:
        return FeatureLayout(
            boundaries=self.getOrDefault("boundaries"),
            slots=self.getOrDefault("slots"),
            cross_buckets=self.getOrDefault("crossBuckets"),
            use_crosses=self.getOrDefault("useCrosses"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout = self.layout()
        return active_indices(slot_columns(dataset, layout), layout)
