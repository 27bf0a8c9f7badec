"""Listening sessions maintained from a stream of plays, merging sessions that late plays join.

Each listener's open sessions are kept in state as (first end, last end, plays). New plays
are merged into them in end-time order: two neighbours belong together when their end times
are at most the gap apart. A session whose last end lies more than the gap behind the
watermark can no longer grow, so it is emitted as final and leaves the state with the listener's next
plays, or once all its sessions have closed; the state of a listener is therefore bounded by the
allowed lateness, not by the length of its history.
A batch emits only the sessions that it changed or closed. A session is known by its listener and
first end. One whose first end is no longer its own, since it became part of another, is emitted with
no plays. So the latest emission of each first end, where it has plays, is the complete session table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from encore.functions.calendar import MICROS_PER_MINUTE, epoch_micros, from_epoch_micros
from encore.operators.prepare import kept_plays
from encore.streaming.common import batch_writer, event_time, landed, read_batches
from encore.tables import PLAYS

STATE_SCHEMA = "firsts array<bigint>, lasts array<bigint>, counts array<bigint>"
OUTPUT_SCHEMA = "listener_id bigint, first_us bigint, last_us bigint, plays bigint, is_final boolean"


def merge_intervals(firsts: np.ndarray, lasts: np.ndarray, counts: np.ndarray, gap_us: int):
    """Merge (first, last, count) intervals whose neighbours are at most ``gap_us`` apart."""
    if len(firsts) == 0:
        return firsts, lasts, counts
    order = np.lexsort((lasts, firsts))
    f, last, c = firsts[order], lasts[order], counts[order]
    reach = np.maximum.accumulate(last)
    starts = np.ones(len(f), dtype=bool)
    starts[1:] = f[1:] - reach[:-1] > gap_us
    group = np.cumsum(starts) - 1
    n = group[-1] + 1
    out_first = f[starts]
    out_last = np.zeros(n, dtype=np.int64)
    np.maximum.at(out_last, group, last)
    out_count = np.zeros(n, dtype=np.int64)
    np.add.at(out_count, group, c)
    return out_first, out_last, out_count


def changed_intervals(before: tuple[np.ndarray, ...], after: tuple[np.ndarray, ...]) -> np.ndarray:
    """Which (first, last, count) intervals of ``after`` are not in ``before``."""
    known = set(zip(*(x.tolist() for x in before)))
    return np.array([interval not in known for interval in zip(*(x.tolist() for x in after))], dtype=bool)


def _session_updater(gap_us: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        listener_id = int(key[0])
        if state.exists:
            firsts, lasts, counts = (np.asarray(x, dtype=np.int64) for x in state.get)
        else:
            firsts = lasts = counts = np.zeros(0, dtype=np.int64)
        before = firsts, lasts, counts
        if not state.hasTimedOut:
            for pdf in batches:
                points = pdf["_us"].to_numpy(dtype=np.int64)
                firsts, lasts, counts = merge_intervals(
                    np.concatenate([firsts, points]), np.concatenate([lasts, points]),
                    np.concatenate([counts, np.ones(len(points), dtype=np.int64)]), gap_us)
        watermark_us = int(state.getCurrentWatermarkMs()) * 1000
        closed = lasts < watermark_us - gap_us if watermark_us > 0 else np.zeros(len(lasts), dtype=bool)
        still = ~closed
        if still.any():
            state.update((firsts[still].tolist(), lasts[still].tolist(), counts[still].tolist()))
            # Only a listener whose last session has closed is called without new plays.
            state.setTimeoutTimestamp(int((lasts[still].max() + gap_us) // 1000) + 1)
        else:
            state.remove()
        told = changed_intervals(before, (firsts, lasts, counts)) | closed
        gone = np.setdiff1d(before[0], firsts)
        yield pd.DataFrame({
            "listener_id": np.full(told.sum() + len(gone), listener_id, dtype=np.int64),
            "first_us": np.concatenate([firsts[told], gone]), "last_us": np.concatenate([lasts[told], gone]),
            "plays": np.concatenate([counts[told], np.zeros(len(gone), dtype=np.int64)]),
            "is_final": np.concatenate([closed[told], np.ones(len(gone), dtype=bool)])})
    return update


def start_sessions(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                   gap_minutes: int = 30, lateness: str = "60 days", files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Keep each listener's sessions up to date as plays land in ``source``."""
    gap_us = int(gap_minutes) * MICROS_PER_MINUTE
    # The state function is shipped by value, so Python workers need not have this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    plays = landed(spark, PLAYS, source, files_per_trigger)
    events = kept_plays(plays).select("listener_id", epoch_micros(F.col("end_time")).alias("_us"),
                                      event_time(F.col("end_time")).alias("_ts"))
    sessions = (events.withWatermark("_ts", lateness).groupBy("listener_id")
                .applyInPandasWithState(_session_updater(gap_us), OUTPUT_SCHEMA, STATE_SCHEMA, "update",
                                        GroupStateTimeout.EventTimeTimeout))
    writer = (sessions.writeStream.outputMode("update").foreachBatch(batch_writer(out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    """Every session as it was last emitted, without those that became part of another."""
    latest = F.max_by(F.struct("last_us", "plays"), F.col("batch")).alias("_s")
    rows = read_batches(spark, out_root).groupBy("listener_id", "first_us").agg(latest).where("_s.plays > 0")
    return rows.select("listener_id", from_epoch_micros(F.col("first_us")).alias("first_end"),
                       from_epoch_micros(F.col("_s.last_us")).alias("last_end"), F.col("_s.plays").alias("plays"))


__all__ = ["merge_intervals", "start_sessions", "current_sessions"]
