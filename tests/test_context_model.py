"""The context tree: a small case, persistence, accuracy against the rule labels, errors."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from encore.operators import context_model as cm
from encore.plans import context_model as jobs
from tests.support import data_root

# Made-up rows of (hour, weekday, energy, tempo, context), one label on each side of a clear cut.
CLEAR = [(6, 1, 0.95, 170.0, "workout"), (10, 2, 0.35, 95.0, "work"), (11, 3, 0.3, 90.0, "work"), (23, 4, 0.1, 65.0, "relaxation"),
         (23, 2, 0.15, 70.0, "relaxation"), (5, 4, 0.9, 165.0, "workout")]


def test_saved_tree_predicts_and_keeps_types(spark, scratch_dir):
    train = spark.createDataFrame(CLEAR, "hour int, weekday int, energy double, tempo double, context string")
    model = cm.train_context_predictor(train, features=["hour", "weekday", "energy", "tempo"])
    path = os.path.join(scratch_dir, "model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    probe = spark.createDataFrame([(6, 3, 0.92, 168.0), (23, 0, 0.12, 66.0)],
                                  "hour int, weekday int, energy double, tempo double")
    scored = cm.predict_context(loaded, probe)
    assert scored.dtypes == [*probe.dtypes, ("predicted_context", "string")]
    got = [r.predicted_context for r in scored.collect()]
    assert got == ["workout", "relaxation"]


def test_missing_feature_and_empty_training_are_errors(spark):
    train = spark.createDataFrame(CLEAR, "hour int, weekday int, energy double, tempo double, context string")
    model = cm.train_context_predictor(train, features=["hour", "weekday", "energy", "tempo"])
    with pytest.raises(ValueError):
        cm.predict_context(model, spark.createDataFrame([(7, 0)], "hour int, weekday int"))
    empty = train.withColumn("energy", F.lit(None).cast("double"))
    with pytest.raises(ValueError):
        cm.train_context_predictor(empty, features=["hour", "weekday", "energy", "tempo"])


def test_build_agrees_with_rules(spark):
    scored = jobs.context_model_build(spark, os.path.join(data_root(), "sf0.01"))
    agree = scored.agg(F.avg((F.col("predicted_context") == F.col("context")).cast("double"))).first()[0]
    assert agree >= 0.85
    assert scored.where(F.col("energy").isNull() | F.col("valence").isNull()).count() == 0


def test_saved_model_scores_every_play(spark):
    folder = os.path.join(data_root(), "sf0.001")
    built = jobs.context_model_build(spark, folder)
    saved = jobs.current_model(spark, folder)
    scored = jobs.predict_context(spark.newSession(), folder)  # a session that trained nothing
    assert jobs.current_model(spark, folder) == saved
    jobs.context_model_build(spark, folder)
    assert jobs.current_model(spark, folder) != saved
    assert dict(built.dtypes)["hour"] == dict(scored.dtypes)["weekday"] == "int"
    assert scored.count() == jobs.inputs.plays(spark, folder).count()
    features = F.col("hour").isNotNull() & F.col("energy").isNotNull() & F.col("tempo").isNotNull()
    features = features & F.col("danceability").isNotNull() & F.col("valence").isNotNull()
    assert scored.where(F.col("predicted_context").isNotNull() != features).count() == 0


def test_holdout_reports_each_label_and_all(spark):
    out = {r.context: r for r in jobs.context_model_holdout(spark, os.path.join(data_root(), "sf0.01")).collect()}
    assert "all" in out and out["all"].agreement >= 0.85
    assert sum(r.plays for k, r in out.items() if k != "all") == out["all"].plays
