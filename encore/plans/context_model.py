"""Jobs that train, save, reload and evaluate the listening-context tree."""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import context_model as cm
from encore.operators.enrich import enrich_audio_features
from encore.operators.prepare import with_calendar
from encore.plans import inputs
from encore.session import kept_dir, work_dir
from encore.sources import ledger
from encore.tables import read_table

MODEL_COLUMNS = ["listener_id", "end_time", "hour", "weekday", "energy", "tempo", "danceability",
                 "valence", "context"]


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept plays with their context label and hour, weekday and the four audio features all
    present. Only the audio features are joined: genres play no part in the model."""
    labelled = inputs.with_contexts(spark, data_dir)
    return cm.complete_rows(labelled.select(*MODEL_COLUMNS), cm.TIME_FEATURES + cm.AUDIO_FEATURES)


def saved_training_rows(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """:func:`training_rows` saved under ``base`` and read back, so the enrichment joins run
    once however many passes training and scoring make."""
    path = os.path.join(base, "training_rows")
    training_rows(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def current_model(spark: SparkSession, data_dir: str) -> str | None:
    """The path of the model last saved for ``data_dir``, by whatever session, or None."""
    base = kept_dir(spark, "context_model", data_dir)
    newest = ledger.latest(spark, base)
    return newest and os.path.join(base, newest["run"], "model")


def context_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every complete enriched play, save the model, reload it and score those plays.

    Once saved whole, the model replaces the one that ``predict_context`` used until then.
    """
    base, run = kept_dir(spark, "context_model", data_dir), uuid.uuid4().hex
    rows = saved_training_rows(spark, data_dir, os.path.join(base, run))
    cm.train_context_predictor(rows).write().save(os.path.join(base, run, "model"))
    ledger.record(spark, base, {"run": run})
    scored = cm.predict_context(PipelineModel.load(os.path.join(base, run, "model")), rows)
    return scored.select(*MODEL_COLUMNS, "predicted_context")


def predict_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every play, skips included, with the model last saved for ``data_dir``.

    Trains and saves one first only when there is none yet. Plays that lack a feature have no
    prediction.
    """
    if not current_model(spark, data_dir):
        context_model_build(spark, data_dir)
    model = PipelineModel.load(current_model(spark, data_dir))
    plays = inputs.plays(spark, data_dir)
    rows = with_calendar(enrich_audio_features(plays, read_table(spark, data_dir, "audio_features")))
    features = [*cm.TIME_FEATURES, *cm.AUDIO_FEATURES]
    rows = rows.select(*plays.columns, *features)
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    # The tree needs numbers everywhere; what it makes of the stand-ins is dropped again.
    filled = rows.withColumn("_row", F.struct(*rows.columns)).withColumn("_complete", complete).fillna(0, features)
    return cm.predict_context(model, filled).select(
        "_row.*", F.when(F.col("_complete"), F.col("predicted_context")).alias("predicted_context"))


def context_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 2023 plays, predict 2024 plays, and report agreement with the rule label."""
    rows = saved_training_rows(spark, data_dir, work_dir(spark, "context_holdout"))
    train = rows.where(F.year("end_time") == 2023)
    test = rows.where(F.year("end_time") == 2024)
    model = cm.train_context_predictor(train)
    scored = cm.predict_context(model, test).withColumn(
        "_agree", (F.col("predicted_context") == F.col("context")).cast("int"))
    per_label = scored.groupBy("context").agg(F.count("*").alias("plays"), F.avg("_agree").alias("agreement"))
    overall = scored.agg(F.lit("all").alias("context"), F.count("*").alias("plays"),
                         F.avg("_agree").alias("agreement"))
    return per_label.unionByName(overall)
