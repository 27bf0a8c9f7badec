"""Enrichment of plays arriving as a stream against fixed catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators.audio import classify_moods
from encore.operators.contexts import categorize_contexts
from encore.operators.enrich import attach_track_dimension
from encore.operators.prepare import kept_plays
from encore.streaming.common import landed
from encore.tables import PLAYS


def start_enrich_plays(spark: SparkSession, source: str, dimension: DataFrame, out_path: str,
                       checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append enriched kept plays to the table at ``out_path`` as plays land in ``source``.

    ``dimension`` is a :func:`encore.operators.enrich.track_dimension` table, best read from
    storage so each micro-batch joins a stored table instead of recomputing it. The file sink
    commits each batch atomically in its log, so a restart neither loses nor repeats rows.
    """
    plays = landed(spark, PLAYS, source, files_per_trigger)
    enriched = categorize_contexts(classify_moods(attach_track_dimension(kept_plays(plays), dimension)))
    out = enriched.drop("hour", "weekday").withColumns(
        {"year": F.year("end_time"), "month": F.month("end_time")})
    writer = (out.writeStream.format("parquet").partitionBy("year", "month")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def enriched_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The rows committed to the enriched play table so far."""
    return spark.read.parquet(out_path).drop("year", "month")
