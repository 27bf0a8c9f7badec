"""Listened time against the clock time it covers, to expose shared accounts and doubled exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import MICROS_PER_MINUTE, MS_PER_HOUR, epoch_micros, hours
from encore.operators.prepare import LISTENER

BUCKET_MINUTES = 60


def overlapping_listening(kept: DataFrame, keys: Sequence[str] = LISTENER, bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Per key: ``hours_played``, ``hours_covered`` by at least one play, and ``most_at_once``.

    A play runs from its end time minus its duration up to, but not including, its end time. Starts
    and ends are added up per moment, then followed within time buckets, so no task walks through
    the moments of a whole history. How many plays run when a bucket begins is only known once the
    buckets are put in order. Until then a bucket keeps the time spent at its lowest level, the only
    level at which nothing can be running.
    """
    end = epoch_micros(F.col("end_time"))
    play = F.array(F.struct((end - F.col("ms_played") * 1000).alias("at"), F.lit(1).alias("change"), F.lit(0).cast("bigint").alias("ms")),
                   F.struct(end.alias("at"), F.lit(-1).alias("change"), F.col("ms_played").alias("ms")))
    moments = (kept.select(*keys, F.inline(play)).groupBy(*keys, "at").agg(F.sum("change").alias("change"), F.sum("ms").alias("ms"))
               .withColumn("bucket", F.floor(F.col("at") / F.lit(bucket_minutes * MICROS_PER_MINUTE))))

    inside = Window.partitionBy(*keys, "bucket").orderBy("at")
    levels = (moments.withColumns({"level": F.sum("change").over(inside), "lasts": F.lead("at").over(inside) - F.col("at")})
              .groupBy(*keys, "bucket", "level")
              .agg(F.sum("lasts").alias("lasts"), F.min("at").alias("first"), F.max("at").alias("last"), F.sum("change").alias("change"),
                   F.sum("ms").alias("ms")))
    buckets = levels.groupBy(*keys, "bucket").agg(
        F.min(F.struct("level", "lasts")).alias("lowest"), F.max("level").alias("highest"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.sum("change").alias("change"), F.sum("ms").alias("ms"))

    in_order = Window.partitionBy(*keys).orderBy("bucket")
    running = F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = buckets.withColumns({"running": running, "until_next": F.lead("first").over(in_order) - F.col("last")})
    silent = (F.when(F.col("running") + F.col("lowest.level") == 0, F.coalesce("lowest.lasts", F.lit(0))).otherwise(0)
              + F.when(F.col("running") + F.col("change") == 0, F.coalesce("until_next", F.lit(0))).otherwise(0))
    covered = F.max("last") - F.min("first") - F.sum(silent)
    return buckets.groupBy(*keys).agg(
        hours(F.sum("ms")).alias("hours_played"), (covered / F.lit(MS_PER_HOUR * 1000)).alias("hours_covered"),
        F.max(F.col("running") + F.col("highest")).alias("most_at_once"))
