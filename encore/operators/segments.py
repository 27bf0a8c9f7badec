"""Groups of listeners with similar taste, judged by the sound of what they play."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.audio import mean_audio_features
from encore.operators.enrich import CONTINUOUS_FEATURES

SEGMENTS = 5
#: Features whose values lie this close together, relative to their size, differ by rounding only.
ROUNDING = 1e-9


def save_profiles(with_audio: DataFrame, path: str) -> DataFrame:
    """Save each listener's mean audio features; listeners who lack one are left out."""
    mean_audio_features(with_audio).dropna().write.parquet(path)
    return with_audio.sparkSession.read.parquet(path)


def _scaled(profiles: DataFrame) -> DataFrame:
    """Add ``features``: the profile with mean 0 and deviation 1 per feature, without features equal in all."""
    measures = {"mean": F.mean, "deviation": F.stddev_pop, "low": F.min, "high": F.max}
    found = profiles.agg(*[f(c).alias(f"{c}_{m}") for c in CONTINUOUS_FEATURES for m, f in measures.items()]).first()
    varied = [c for c in CONTINUOUS_FEATURES
              if found[f"{c}_high"] - found[f"{c}_low"] > ROUNDING * max(abs(found[f"{c}_high"]), abs(found[f"{c}_low"]))]
    values = [(F.col(c) - found[f"{c}_mean"]) / found[f"{c}_deviation"] for c in varied] or [F.lit(0.0)]
    return profiles.withColumn("features", array_to_vector(F.array(*values)))


def listener_segments(profiles: DataFrame, segments: int = SEGMENTS, tries: int = 5) -> DataFrame:
    """Add ``segment`` to saved profiles: k-means over the scaled features, every listener counting the same.

    Each segment has a listener; there are fewer than ``segments`` only if there are fewer different profiles.
    A division that leaves a segment empty is tried again from other centres, and is an error after
    ``tries``. No profiles give an empty table.
    """
    columns = ["listener_id", F.col("prediction").alias("segment"), *CONTINUOUS_FEATURES]
    if profiles.isEmpty():
        return profiles.withColumn("prediction", F.lit(0)).select(*columns)
    scaled = _scaled(profiles)
    wanted = scaled.select("features").distinct().limit(segments).count()
    for seed in range(tries):
        # As many steps as segments find enough different centres even among few profiles.
        model = KMeans(k=segments, seed=seed, initSteps=segments, maxIter=200).fit(scaled)
        divided = model.transform(scaled)
        if divided.select("prediction").distinct().count() == wanted:
            return divided.select(*columns)
    raise RuntimeError(f"no division of the listeners into {wanted} segments in {tries} tries")
