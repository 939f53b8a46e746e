"""The preprocessing steps composed as a pyspark.ml Pipeline, saved and loaded."""

import os

from pyspark.ml import Pipeline, PipelineModel

from clicklab.operators.stages import FillDefaults, SlotFeatures, VocabularyEncoder
from tests.test_vocabulary import EVAL, SCHEMA, TRAIN


def test_pipeline_fit_transform_save_load(spark, scratch):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    held = spark.createDataFrame(EVAL, SCHEMA)
    pipeline = Pipeline(stages=[FillDefaults(), VocabularyEncoder(threshold=2), SlotFeatures(slots=16)])
    model = pipeline.fit(train)
    out = model.transform(held)
    got = {r.example_id: (r.categorical_feature_2_id, r.categorical_feature_3_id, list(r.active_indices)) for r in out.collect()}
    assert got == {
        20: (1, 0, [4, 6, 21]),
        21: (-1, -1, [2]),
        22: (-1, 1, [0, 22]),
        23: (-1, 1, [3, 22]),
        24: (-1, 1, [3, 22]),
    }
    path = os.path.join(scratch, "pipeline")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    again = {r.example_id: (r.categorical_feature_2_id, r.categorical_feature_3_id, list(r.active_indices))
             for r in loaded.transform(held).collect()}
    assert again == got
    assert loaded.stages[1].getOrDefault("threshold") == 2
