"""Streaming jobs on small landed files: results equal the batch answers after a restart."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators import sessions as ses
from encore.operators.enrich import track_dimension
from encore.operators.prepare import kept_plays
from encore.streaming import enrich as st_enrich
from encore.streaming import hourly as st_hourly
from encore.streaming import sessions as st_sessions
from encore.streaming.common import read_batches, run_to_end
from encore.streaming.sessions import merge_intervals
from tests.helpers import artists, audio, plays, tracks


def _brute_sessions(times, gap):
    out = []
    for t in sorted(times):
        if out and t - out[-1][1] <= gap:
            out[-1][1] = t
            out[-1][2] += 1
        else:
            out.append([t, t, 1])
    return [tuple(x) for x in out]


@pytest.mark.parametrize("seed", range(5))
def test_interval_merge_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    times = rng.integers(0, 500, size=60)
    gap = 10
    half = len(times) // 2
    f, last, c = merge_intervals(times[:half], times[:half], np.ones(half, dtype=np.int64), gap)
    f, last, c = merge_intervals(np.concatenate([f, times[half:]]), np.concatenate([last, times[half:]]),
                                 np.concatenate([c, np.ones(len(times) - half, dtype=np.int64)]), gap)
    assert list(zip(f.tolist(), last.tolist(), c.tolist())) == _brute_sessions(times.tolist(), gap)


# Arrival order: a late play (10:40) arrives last and joins two sessions into one.
ROWS = [("2023-01-01 10:00", "A", "x", 60000, "t1"), ("2023-01-01 10:20", "B", "y", 60000, "t2"),
        ("2023-01-01 11:05", "A", "z", 60000, "t1"), ("2023-01-01 11:30", "C", "w", 60000, None),
        ("2023-01-03 09:00", "A", "x", 20000, "t1"), ("2023-01-01 10:45", "A", "q", 60000, "t2")]


def _land(spark, rows, folder):
    plays(spark, rows).coalesce(1).write.parquet(folder)


def test_stream_sessions_merge_after_restart(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ck"))
    source = os.path.join(landing, "*", "*.parquet")
    _land(spark, ROWS[:4], os.path.join(landing, "a"))
    run_to_end(st_sessions.start_sessions(spark, source, out, ck))
    first = st_sessions.current_sessions(spark, out).count()
    _land(spark, ROWS[4:], os.path.join(landing, "b"))
    run_to_end(st_sessions.start_sessions(spark, source, out, ck))
    got = sorted((r.first_end, r.last_end, r.plays) for r in st_sessions.current_sessions(spark, out).collect())
    labelled = ses.detect_sessions(kept_plays(plays(spark, ROWS)))
    expect = sorted((r.f, r.last, r.n) for r in labelled.groupBy("session_id").agg(
        F.min("end_time").alias("f"), F.max("end_time").alias("last"), F.count("*").alias("n")).collect())
    assert first == 2 and got == expect and len(got) == 1


def test_a_batch_emits_only_changed_sessions(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ck"))
    source = os.path.join(landing, "*", "*.parquet")
    later = [(f"2023-01-0{d} 10:00", "A", "x", 60000, "t1") for d in (2, 3, 4)]
    # The last landing brings a play before the first session's start, so that session gets a new first end.
    for i, rows in enumerate([ROWS[:4] + later, ROWS[5:], [("2023-01-01 09:50", "A", "x", 60000, "t1")]]):
        _land(spark, rows, os.path.join(landing, str(i)))
        run_to_end(st_sessions.start_sessions(spark, source, out, ck))
    emitted = {}
    for r in read_batches(spark, out).collect():
        emitted.setdefault(r.batch, []).append(r.plays)
    assert [sorted(emitted[b]) for b in sorted(emitted)] == [[1, 1, 1, 2, 2], [0, 5], [0, 6]]
    assert sorted(r.plays for r in st_sessions.current_sessions(spark, out).collect()) == [1, 1, 1, 6]


def test_a_listener_is_called_without_new_plays_only_once_all_sessions_have_closed(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ck"))
    days = ["2023-01-01", "2023-03-15", "2023-04-01"]
    _land(spark, [(f"{d} 10:00", "A", "x", 60000, "t1") for d in days], landing)
    run_to_end(st_sessions.start_sessions(spark, os.path.join(landing, "*.parquet"), out, ck))
    # The watermark passes the first session after the batch, which alone is no reason for another call.
    assert [r.plays for r in read_batches(spark, out).collect()] == [1, 1, 1]
    assert st_sessions.current_sessions(spark, out).count() == 3


def test_stream_hourly_totals_after_restart(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ck"))
    source = os.path.join(landing, "*", "*.parquet")
    _land(spark, ROWS[:3], os.path.join(landing, "a"))
    run_to_end(st_hourly.start_hourly_listening(spark, source, out, ck))
    _land(spark, ROWS[3:], os.path.join(landing, "b"))
    run_to_end(st_hourly.start_hourly_listening(spark, source, out, ck))
    got = {(r.window_start.hour, r.window_start.day): (r.plays, r.minutes_played)
           for r in st_hourly.hourly_listening(spark, out).collect()}
    assert got == {(10, 1): (3, 3.0), (11, 1): (2, 2.0)}


def test_stream_enrichment_appends_each_row_once(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ck"))
    source = os.path.join(landing, "*", "*.parquet")
    dim = track_dimension(tracks(spark, [("t1", ["a1"]), ("t2", [])]), artists(spark, [("a1", ["pop"])]),
                          audio(spark, [("t1", 0.9, 0.9, 130.0, 0.5)]))
    _land(spark, ROWS[:3], os.path.join(landing, "a"))
    run_to_end(st_enrich.start_enrich_plays(spark, source, dim, out, ck))
    _land(spark, ROWS[3:], os.path.join(landing, "b"))
    run_to_end(st_enrich.start_enrich_plays(spark, source, dim, out, ck))
    run_to_end(st_enrich.start_enrich_plays(spark, source, dim, out, ck))
    table = st_enrich.enriched_table(spark, out)
    assert table.count() == 5
    moods = {r.track_name: (r.genres, r.mood) for r in table.collect()}
    assert moods["x"] == (["pop"], "Happy") and moods["y"] == ([], None)
