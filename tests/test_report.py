"""The saved report bundle holds, table by table, what each job computes on its own."""

from __future__ import annotations

import os

import pytest

from encore.operators import discovery as disc
from encore.operators import patterns as pat
from encore.operators import rankings as rk
from encore.operators import streaks as stk
from encore.operators.prepare import kept_plays
from encore.plans import builds, listening
from encore.tables import read_table
from tests.helpers import plays
from tests.support import assert_same_rows, data_root


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = str(tmp_path_factory.mktemp("report") / "bundle")
    manifest = builds.write_report(kept_plays(read_table(spark, data_dir, "plays")), out)
    return data_dir, out, {r.result: r.rows for r in manifest.collect()}


@pytest.mark.parametrize("name", builds.REPORT_RESULTS)
def test_saved_table_equals_job(spark, report, name):
    data_dir, out, manifest = report
    saved = spark.read.parquet(os.path.join(out, name))
    assert manifest[name] == saved.count()
    assert_same_rows(saved, getattr(listening, name)(spark, data_dir).toPandas())


@pytest.mark.parametrize("op", [pat.listening_by_hour, pat.listening_by_weekday, pat.listening_by_month,
                                pat.listening_heatmap, stk.activity_coverage, stk.longest_streak],
                         ids=lambda f: f.__name__)
@pytest.mark.parametrize("keys", [("listener_id",), ()])
def test_hourly_rollup_gives_the_same_patterns(spark, op, keys):
    kept = kept_plays(read_table(spark, os.path.join(data_root(), "odd"), "plays"))
    assert_same_rows(op(pat.hourly_rollup(kept, keys), keys), op(kept, keys).toPandas())


@pytest.mark.parametrize("op", [pat.basic_stats, disc.monthly_unique_artists, rk.top_artists_by_count, rk.top_artists_by_time,
                                rk.top_tracks_by_count, rk.top_tracks_by_time], ids=lambda f: f.__name__)
@pytest.mark.parametrize("keys", [("listener_id",), ()])
def test_song_rollup_gives_the_same_answers(spark, op, keys):
    kept = kept_plays(read_table(spark, os.path.join(data_root(), "odd"), "plays"))
    assert_same_rows(op(pat.song_rollup(kept, keys), keys=keys), op(kept, keys=keys).toPandas())


# Repeated songs, equal titles of two artists, months apart, nulls, and a listener without an id.
SONG_ROWS = [(1, "2023-01-01 10:00", "A", "x", 60000, "t1"), (1, "2023-02-01 10:00", "A", "x", 90000, "t1"),
             (1, "2023-02-01 10:00", "B", "x", 200000, None), (1, "2023-02-02 10:00", None, "x", 60000, "t1"),
             (2, "2023-02-02 10:00", "A", None, 60000, "t1"), (2, "2023-02-02 10:00", "A", "x", 60000, "t1"),
             (None, "2023-02-02 10:00", "A", "y", 60000, "t2"), (None, "2023-02-02 10:00", "A", "y", 60000, "t2")]


@pytest.mark.parametrize("op", [rk.top_tracks_by_count, rk.top_tracks_by_time], ids=lambda f: f.__name__)
@pytest.mark.parametrize("keys", [("listener_id",), ()])
def test_songs_summed_once_are_ranked_without_summing_them_again(spark, op, keys):
    kept = plays(spark, SONG_ROWS)
    ranked = op(pat.song_rollup(kept, keys, monthly=False), keys=keys, summed=True)
    assert_same_rows(ranked, op(kept, keys=keys).toPandas())


def test_report_saves_plays_without_ids_and_each_song_once(spark, tmp_path):
    out = str(tmp_path / "bundle")
    builds.write_report(plays(spark, SONG_ROWS), out)
    assert "track_id" not in spark.read.parquet(os.path.join(out, "kept_plays")).columns
    assert spark.read.parquet(os.path.join(out, "song_rollup")).count() == 6
