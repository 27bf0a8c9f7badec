"""Shared pieces: event-time columns, batch-keyed sinks and running a query to the end."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from encore.functions.calendar import epoch_micros, from_epoch_micros


def event_time(ntz: Column) -> Column:
    """A ``TIMESTAMP`` for watermarks and windows whose UTC reading is the wall-clock ``ntz``.

    Watermarks need ``TIMESTAMP``; converting through microseconds keeps hour windows aligned to
    wall-clock hours whatever the session time zone.
    """
    return F.timestamp_micros(epoch_micros(ntz))


def wall_clock(ts: Column) -> Column:
    """Inverse of :func:`event_time`, back to ``TIMESTAMP_NTZ``."""
    return from_epoch_micros(F.unix_micros(ts))


def landed(spark: SparkSession, schema: StructType, source: str, files_per_trigger: int | None) -> DataFrame:
    """Parquet files as they land in ``source``: all new ones per micro-batch, or at most so many."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def batch_writer(root: str, write: Callable[[DataFrame, str], None] | None = None):
    """A ``foreachBatch`` function that writes each micro-batch to its own batch folder.

    A batch that is replayed after a restart overwrites its own folder, so the output never
    holds a batch twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        target = batch_path(root, batch_id)
        if write is None:
            batch.write.mode("overwrite").parquet(target)
        else:
            write(batch, target)
    return handle


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batch folders under ``root``, with the batch id as ``batch``."""
    return spark.read.parquet(root)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source, and surface any failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
