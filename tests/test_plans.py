"""Plan checks: batch jobs stay in the JVM, never form a Cartesian product, and read only the
columns and rows they need from Parquet."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from encore.operators.discovery import flag_first_listens
from encore.plans import catalog, enriched, listening, sessions
from tests.support import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [listening.basic_stats, listening.listening_by_weekday, listening.listening_heatmap,
        listening.top_artists_by_time, listening.global_top_artists, listening.flag_first_listens,
        listening.longest_streak, sessions.detect_sessions, sessions.session_statistics,
        sessions.session_length_histogram, sessions.artist_continuity, sessions.listener_overview,
        enriched.enrich_genres, enriched.genre_vocabulary, enriched.average_audio_features,
        enriched.context_distribution, enriched.monthly_listening_profile, enriched.enriched_plays,
        catalog.play_totals, catalog.resolve_track_ids, catalog.word_frequencies]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian(spark, job):
    text = plan_text(job(spark, os.path.join(data_root(), "sf0.01")))
    for node in PYTHON_NODES + CROSS_NODES:
        assert node not in text, f"{node} in plan of {job.__name__}"


def test_scan_prunes_columns_and_pushes_skip_filter(spark):
    text = plan_text(listening.listening_by_hour(spark, os.path.join(data_root(), "sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("artist_name" not in s and "track_id" not in s for s in schemas)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(ms_played,30000\)", text)
    assert "IsNotNull(end_time)" in text


def test_sessions_window_is_never_per_listener_only(spark):
    text = plan_text(sessions.detect_sessions(spark, os.path.join(data_root(), "sf0.01")))
    # The play-level window partitions by listener and time bucket; only the per-bucket
    # summary is windowed by listener alone.
    assert re.search(r"hashpartitioning\(_key#\d+, _bucket#\d+L?", text)
    lag_windows = re.findall(r"Arguments: \[lag\(end_time[^\n]*", text)
    assert lag_windows and all("_bucket" in w for w in lag_windows)


def _shuffles(df) -> int:
    """Shuffles of a finished plan, without those that it reuses."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return len(re.findall(r"[-] Exchange ", out.getvalue().split("Initial Plan")[0]))


def test_session_table_shuffles_combined_plays_only(spark):
    df = sessions.session_table(spark, os.path.join(data_root(), "sf0.01"))
    df.collect()
    assert _shuffles(df) < 8
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    # The scan feeds a partial aggregate, so no play is shuffled as a row of its own.
    above_scan = out.getvalue().split("Initial Plan")[0].split("FileScan")[0].rsplit("Exchange", 1)[1]
    assert "partial_min" in above_scan and "partial_count" in above_scan


def test_session_summary_and_labels_share_one_shuffle(spark):
    # Both the per-bucket summary and the per-time labels read the same (listener, bucket)
    # shuffle of the end-time rows; after a run the final plan shows the second use as a
    # reused exchange.
    df = sessions.detect_sessions(spark, os.path.join(data_root(), "sf0.01"))
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    text = out.getvalue()
    assert "isFinalPlan=true" in text
    assert re.search(r"ReusedExchange[^\n]*hashpartitioning\(_key#\d+, _bucket#", text)
    assert _shuffles(df) < 8


@pytest.mark.parametrize("job", [listening.artist_discovery_ratio, enriched.genre_discovery_ratio],
                         ids=lambda f: f.__name__)
def test_discovery_reads_its_rows_once(spark, job):
    # Monthly totals and first listens come from one per-time aggregate, shuffled once.
    df = job(spark, os.path.join(data_root(), "sf0.01"))
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    final = out.getvalue().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("plays.parquet") == 1


def test_plays_of_one_dominant_artist_are_split_over_tasks(spark):
    """A third of the plays share listener and artist; adaptive execution must split their join."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.files.maxPartitionBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 120_000, 1, 8).selectExpr(
            "cast(1 as bigint) as listener_id", "timestamp_ntz'2023-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) as end_time",
            "if(id % 3 = 0, 'hit', concat('artist ', id % 5000)) as artist_name", "sha2(cast(id as string), 256) as track_name")
        flagged = flag_first_listens(rows)
        assert sum(r.is_first_listen for r in flagged.collect()) == 5_001
        assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("job", [sessions.session_table, sessions.session_statistics], ids=lambda f: f.__name__)
def test_session_measures_leave_track_ids_unread(spark, job):
    # Track ids hardly compress, and no measure of a session depends on them.
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan_text(job(spark, os.path.join(data_root(), "sf0.01"))))
    assert schemas and all("track_id" not in s for s in schemas)


def test_artist_continuity_reads_times_and_artists_alone(spark):
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan_text(sessions.artist_continuity(spark, os.path.join(data_root(), "sf0.01"))))
    assert schemas and all("track_name" not in s and "track_id" not in s for s in schemas)


def test_plays_are_shuffled_once_for_their_session_labels(spark):
    df = sessions.detect_sessions(spark, os.path.join(data_root(), "sf0.01"))
    df.collect()
    assert _shuffles(df) <= 3
