"""Jobs over the taste of all listeners: new music checked against what was played afterwards, and
groups of listeners."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import recommend as rec
from encore.operators import segments as seg
from encore.plans import inputs
from encore.session import work_dir

CUTOFF = datetime(2024, 1, 1)


def recommend_new_music(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, limit: int = 10) -> DataFrame:
    """Ten new songs for each listener, learned from the plays before ``cutoff`` alone, and whether
    the listener played them from then on."""
    plays, path = inputs.plays(spark, data_dir), work_dir(spark, "recommender")
    at = F.lit(cutoff).cast("timestamp_ntz")
    rec.train_recommender(rec.songs_heard(plays.where(F.col("end_time") < at)), path)
    return rec.with_heard_later(rec.recommend(spark, path, limit), rec.songs_heard(plays.where(F.col("end_time") >= at)))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listeners in five groups of similar taste, with the mean audio features of their plays."""
    return seg.listener_segments(seg.save_profiles(inputs.with_audio(spark, data_dir), work_dir(spark, "listener_profiles")))
