"""Merging uploads into a saved history: what is rewritten, what stays, and repeated runs."""

from __future__ import annotations

import json
import os
from datetime import datetime

from encore.plans import merge
from encore.tables import HISTORY_FILES, PLAYS


def _body(*plays):
    """An export file made up for the test, of (end time, artist, title, ms, track id)."""
    return json.dumps([dict(zip(["endTime", "artistName", "trackName", "msPlayed", "trackId"], p)) for p in plays])


def _files(store):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(os.path.join(store, "plays")) for f in names}


def _rows(spark, store):
    return {(r.end_time and str(r.end_time)[:10], r.artist_name): (r.track_id, r.in_history, r.uploads) for r in merge.read_history_store(spark, store).collect()}


def test_only_touched_months_are_written(spark, scratch_dir):
    store = os.path.join(scratch_dir, "history")
    at = datetime(2024, 3, 5, 10)
    plays = [(1, at, "A", "x", 40_000, "t9"), (1, at, "A", "x", 40_000, None), (1, datetime(2024, 4, 1), "B", "y", 5, None), (1, None, "C", None, None, None)]
    merge.start_history_store(spark.createDataFrame(plays, PLAYS), store)
    assert _rows(spark, store) == {("2024-03-05", "A"): ("t9", True, 0), ("2024-04-01", "B"): (None, True, 0), (None, "C"): (None, True, 0)}
    before = _files(store)

    march = _body(("2024-03-05 10:00", "A", "x", 40_000, "t1"), ("2024-03-05 10:00", "A", "x", 40_000), ("2024-03-09 11:00", "D", "z", 1))
    rows = [(7, 1, "StreamingHistory0.json", at, march), (8, 1, "StreamingHistory0.json", at, march),
            (9, 1, "StreamingHistory1.json", at, march[:-3]), (10, 1, "Userdata.json", at, march)]
    uploads = spark.createDataFrame(rows, HISTORY_FILES)
    assert merge.merge_uploads(uploads, store) == ["year=2024/month=3"]
    merged = {("2024-03-05", "A"): ("t1", True, 2), ("2024-03-09", "D"): (None, False, 2), ("2024-04-01", "B"): (None, True, 0), (None, "C"): (None, True, 0)}
    assert _rows(spark, store) == merged
    after = _files(store)
    assert before.items() <= after.items() and all("month=3" in f or f.endswith("SUCCESS") or f.endswith(".crc") for f in after.keys() - before.keys())
    quarantine = spark.read.parquet(os.path.join(store, "quarantine", "*"))
    assert [(r.upload_id, r.body) for r in quarantine.collect()] == [(9, march[:-3])]

    # The same uploads again change nothing; a repeated file under a new id adds no row.
    assert merge.merge_uploads(uploads, store) == [] and _files(store) == after
    merge.merge_uploads(spark.createDataFrame([(11, 1, "StreamingHistory0.json", at, march)], HISTORY_FILES), store)
    assert _rows(spark, store) == merged | {("2024-03-05", "A"): ("t1", True, 3), ("2024-03-09", "D"): (None, False, 3)}


def test_a_history_can_begin_with_uploads_alone(spark, scratch_dir):
    store = os.path.join(scratch_dir, "history")
    row = (1, 5, "StreamingHistory0.json", datetime(2025, 1, 1), _body((None, "A", None, None), ("2024-12-31 23:59", "A", "x", 1)))
    assert merge.read_history_store(spark, store).count() == 0
    assert len(merge.merge_uploads(spark.createDataFrame([row], HISTORY_FILES), store)) == 2
    assert _rows(spark, store) == {("2024-12-31", "A"): (None, False, 1), (None, "A"): (None, False, 1)}


def test_plays_beside_the_uploads_are_kept_as_they_are(spark, scratch_dir):
    store = os.path.join(scratch_dir, "history")
    at = datetime(2024, 3, 5, 10)
    plays = [(1, at, "A", "x", 40_000, None), (2, at, "A", "x", 40_000, None), (None, at, "E", "x", 40_000, None)]
    merge.start_history_store(spark.createDataFrame(plays, PLAYS), store)
    march = _body(("2024-03-05 10:00", "A", "x", 40_000, "t1"))
    merge.merge_uploads(spark.createDataFrame([(7, 1, "StreamingHistory0.json", at, march)], HISTORY_FILES), store)
    rows = {(r.listener_id, r.artist_name, r.track_id, r.uploads) for r in merge.read_history_store(spark, store).collect()}
    assert rows == {(1, "A", "t1", 1), (2, "A", None, 0), (None, "E", None, 0)}


def test_copies_are_joined_in_one_shuffle(spark):
    plays = spark.createDataFrame([(1, datetime(2024, 3, 5), "A", "x", 1, None, True, 0)] * 2, merge.HISTORY_COLUMNS)
    joined = merge._each_play_once(plays)
    assert joined.count() == 1 and joined._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
