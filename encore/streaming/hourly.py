"""Per-listener listening totals in one-hour event-time windows, late rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.calendar import minutes
from encore.operators.prepare import kept_plays
from encore.streaming.common import batch_writer, event_time, landed, read_batches, wall_clock
from encore.tables import PLAYS


def start_hourly_listening(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                           lateness: str = "60 days", files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Keep plays and minutes per listener and hour window up to date as plays land in ``source``.

    The watermark trails the latest end time by ``lateness``, so rows that late still count and
    state for older windows is dropped. Update mode emits each changed window with its new
    totals; every micro-batch goes to its own folder and the latest emission of a window wins.
    """
    plays = landed(spark, PLAYS, source, files_per_trigger)
    kept = kept_plays(plays).withColumn("_ts", event_time(F.col("end_time")))
    agg = (kept.withWatermark("_ts", lateness)
           .groupBy("listener_id", F.window("_ts", "1 hour").alias("_w"))
           .agg(F.count("*").alias("plays"), F.sum("ms_played").alias("_ms")))
    out = agg.select("listener_id", wall_clock(F.col("_w.start")).alias("window_start"),
                     wall_clock(F.col("_w.end")).alias("window_end"), "plays",
                     minutes(F.col("_ms")).alias("minutes_played"))
    writer = (out.writeStream.outputMode("update").foreachBatch(batch_writer(out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_listening(spark: SparkSession, out_root: str) -> DataFrame:
    """Current totals: the latest emitted row of each listener and window."""
    rows = read_batches(spark, out_root)
    latest = Window.partitionBy("listener_id", "window_start").orderBy(F.col("batch").desc())
    return (rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select("listener_id", "window_start", "window_end", "plays", "minutes_played"))
