"""Activity coverage and streaks of consecutive listening days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.prepare import LISTENER


def activity_coverage(kept: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Active days, the inclusive calendar span and their ratio."""
    d = F.to_date("end_time")
    agg = kept.groupBy(*keys).agg(
        F.countDistinct(d).alias("days_with_activity"),
        (F.datediff(F.max(d), F.min(d)) + 1).cast("bigint").alias("total_days_range"))
    return agg.withColumn("activity_ratio", F.col("days_with_activity") / F.col("total_days_range"))


def active_dates(kept: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    return kept.select(*keys, F.to_date("end_time").alias("date")).distinct()


def longest_streak(kept: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Longest run of consecutive active days with its first and last day; the earliest wins a tie.

    The window runs over distinct active dates, at most one row per key and calendar day, so
    its size is bounded by the time span rather than by the number of plays.
    """
    dates = active_dates(kept, keys)
    w = Window.partitionBy(*keys).orderBy("date")
    runs = (dates.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(w)))
            .groupBy(*keys, "_run")
            .agg(F.count("*").cast("int").alias("_len"), F.min("date").alias("_start"),
                 F.max("date").alias("_end")))
    best = runs.groupBy(*keys).agg(
        F.min_by(F.struct("_len", "_start", "_end"), F.struct((-F.col("_len")).alias("l"),
                                                             F.col("_start").alias("s"))).alias("_b"))
    return best.select(*keys, F.col("_b._len").alias("longest_streak"),
                       F.col("_b._start").alias("longest_streak_start"),
                       F.col("_b._end").alias("longest_streak_end"))
