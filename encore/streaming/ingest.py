"""Continuous ingestion of history uploads into the typed play table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from encore.sources import history as hist
from encore.streaming.common import batch_writer, landed, read_batches
from encore.tables import HISTORY_FILES


def start_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                 files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse uploads (rows of history_files landing as Parquet under ``source``) as they arrive.

    Each micro-batch writes its loaded records to ``out_dir/plays`` and its corrupt uploads,
    whole, to ``out_dir/quarantine``, both in a folder named by the batch id.
    """
    uploads = landed(spark, HISTORY_FILES, source, files_per_trigger)
    plays_root = os.path.join(out_dir, "plays")
    quarantine_root = os.path.join(out_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = hist.parse_bodies(hist.take_history_uploads(batch)).persist()
        try:
            batch_writer(plays_root)(hist.loaded_records(parsed), batch_id)
            batch_writer(quarantine_root)(hist.quarantined(parsed), batch_id)
        finally:
            parsed.unpersist()

    writer = uploads.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every record loaded so far."""
    return read_batches(spark, os.path.join(out_dir, "plays")).drop("batch")
