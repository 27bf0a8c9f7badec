"""Audio-feature profiles and moods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import WEEKDAY_NAMES, hours, minutes
from encore.operators.enrich import CONTINUOUS_FEATURES, nan_to_null
from encore.operators.patterns import unpivot_matrix
from encore.operators.prepare import LISTENER

# Mood labels in column order.
MOODS = ["Happy", "Angry", "Relaxed", "Sad"]


def require_columns(df: DataFrame, columns: Sequence[str], why: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{why} needs columns {missing}; enrich the plays first")


def mood_of(energy: Column, valence: Column) -> Column:
    """Happy (both > 0.5), Angry (energy only), Relaxed (valence only), Sad; null if either is missing."""
    e, v = nan_to_null(energy), nan_to_null(valence)
    return (F.when(e.isNull() | v.isNull(), F.lit(None).cast("string"))
            .when((e > 0.5) & (v > 0.5), "Happy")
            .when(e > 0.5, "Angry")
            .when(v > 0.5, "Relaxed")
            .otherwise("Sad"))


def classify_moods(enriched: DataFrame) -> DataFrame:
    """Add ``mood`` from energy and valence."""
    require_columns(enriched, ["energy", "valence"], "mood classification")
    return enriched.withColumn("mood", mood_of(F.col("energy"), F.col("valence")))


def _weighted(feature: str) -> Column:
    f = nan_to_null(F.col(feature))
    num = F.sum(f * F.col("ms_played"))
    den = F.sum(F.when(f.isNotNull(), F.col("ms_played")))
    return F.try_divide(num, den)


def mean_audio_features(enriched: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Time-weighted mean of each continuous feature, one row per key and one column per feature.

    Each feature uses only its own non-null rows, in the weights too; null if it has none. All
    nine means come from one aggregation pass.
    """
    present = [f for f in CONTINUOUS_FEATURES if f in enriched.columns]
    if not present:
        raise ValueError("average audio features needs audio columns; enrich the plays first")
    return enriched.groupBy(*keys).agg(*[_weighted(f).alias(f) for f in present])


def average_audio_features(enriched: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """The means of :func:`mean_audio_features`, one row per key and feature."""
    wide = mean_audio_features(enriched, keys)
    return wide.unpivot(list(keys), [c for c in wide.columns if c not in keys], "feature", "weighted_avg")


def audio_feature_trend(enriched: DataFrame, feature: str = "energy",
                        keys: Sequence[str] = LISTENER) -> DataFrame:
    """Monthly time-weighted mean of one feature; months with no value have no row."""
    require_columns(enriched, [feature], "the feature trend")
    f = nan_to_null(F.col(feature))
    rows = enriched.where(f.isNotNull())
    return (rows.groupBy(*keys, F.year("end_time").alias("year"), F.month("end_time").alias("month"))
            .agg((F.sum(f * F.col("ms_played")) / F.sum("ms_played")).alias("weighted_avg")))


def mood_distribution(moods: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Plays and hours per non-null mood."""
    return (moods.where(F.col("mood").isNotNull()).groupBy(*keys, "mood")
            .agg(F.count("*").alias("play_count"), hours(F.sum("ms_played")).alias("hours_played")))


def _mood_minutes(moods: DataFrame, group: list) -> DataFrame:
    return moods.where(F.col("mood").isNotNull()).groupBy(*group).agg(
        *[F.coalesce(minutes(F.sum(F.when(F.col("mood") == m, F.col("ms_played")))), F.lit(0.0)).alias(m)
          for m in MOODS])


def mood_by_hour(moods: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Minutes by hour x mood; one column per mood, always all four."""
    return _mood_minutes(moods, [*keys, F.hour("end_time").alias("hour")])


def mood_by_hour_long(wide: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """The hour x mood matrix of :func:`mood_by_hour` as long rows, zero cells kept."""
    return unpivot_matrix(wide, [*keys, "hour"], MOODS, "mood", "minutes_played")


def mood_by_weekday(moods: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Minutes by weekday x mood; one column per mood."""
    wide = _mood_minutes(moods, [*keys, F.weekday("end_time").alias("weekday")])
    names = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("weekday") + 1)
    return wide.select(*keys, "weekday", names.alias("weekday_name"), *MOODS)
