"""Small hand-built cases with known answers, including the boundary cases of each rule."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from encore.operators import audio as au
from encore.operators import contexts as cx
from encore.operators import discovery as disc
from encore.operators import enrich as en
from encore.operators import lyrics as ly
from encore.operators import patterns as pat
from encore.operators import rankings as rk
from encore.operators import sessions as ses
from encore.operators import streaks as stk
from encore.operators.prepare import drop_skips, kept_plays, with_calendar
from tests.helpers import artists, audio, collect, plays, tracks

# Made-up plays; every expected value below is worked out by hand.
WEEK = [("2023-03-01 08:00", "Nora", "Dune", 100000, "p1"), ("2023-03-01 09:00", "Nora", "Reef", 200000, "p2"),
        ("2023-03-02 20:00", "Otto", "Dune", 300000, "p3"), ("2023-03-04 21:30", "Nora", "Dune", 100000, "p1")]
WEEK_GENRES = {"p1": ["folk"], "p2": ["folk", "jazz"], "p3": ["metal", "jazz", "folk"]}


@pytest.fixture
def week(spark):
    return plays(spark, WEEK)


@pytest.fixture
def week_genres(spark, week):
    t = tracks(spark, [(tid, [f"by_{tid}"]) for tid in WEEK_GENRES])
    a = artists(spark, [(f"by_{tid}", g) for tid, g in WEEK_GENRES.items()])
    return en.enrich_genres(week, t, a)


def test_overview(week):
    row = pat.basic_stats(week).first()
    assert (row.total_songs_played, row.unique_tracks, row.unique_artists) == (4, 2, 2)
    assert row.total_listening_hours == pytest.approx(7 / 36)
    assert row.date_range_days == 3 and row.avg_daily_hours == pytest.approx(7 / 108)


def test_genre_rankings(week_genres):
    rows = en.explode_genres(week_genres)
    assert [(r["genre"], r["play_count"]) for r in collect(rk.top_genres_by_count(rows), "rank")] == [("folk", 4), ("jazz", 2), ("metal", 1)]
    assert [r["genre"] for r in collect(rk.top_genres_by_time(rows), "rank")] == ["folk", "jazz", "metal"]
    assert disc.genre_vocabulary(week_genres).first().unique_genres_count == 3


def test_discovery_and_streak(week, week_genres):
    assert disc.discovery_ratio(disc.flag_first_listens(week)).first().discovery_ratio == pytest.approx(1 / 2)
    genre_flags = disc.flag_first_listens(en.explode_genres(week_genres), "genre")
    assert disc.discovery_ratio(genre_flags).first().discovery_ratio == pytest.approx(3 / 7)
    assert stk.longest_streak(week).first().longest_streak == 2


def test_weighted_features_and_moods(spark, week):
    a = audio(spark, [("p1", 0.2, 0.9, 90.0, 0.1), ("p2", 0.4, 0.3, 90.0, 0.9), ("p3", 0.6, 0.1, 90.0, 0.5)])
    enriched = en.enrich_audio_features(week, a)
    avg = {r.feature: r.weighted_avg for r in au.average_audio_features(enriched).collect()}
    assert avg["energy"] == pytest.approx(3 / 7) and avg["danceability"] == pytest.approx(1 / 2)
    moods = [r.mood for r in au.classify_moods(enriched).orderBy("end_time").collect()]
    assert moods == ["Relaxed", "Sad", "Angry", "Relaxed"]


TWO_EVENINGS = [("2023-05-06 22:50", "Ida", "a", 300000), ("2023-05-06 23:10", "Ida", "b", 240000),
                ("2023-05-06 23:40", "Jo", "c", 60000), ("2023-05-08 07:30", "Kim", "d", 120000), ("2023-05-08 07:33", "Lee", "e", 60000)]


@pytest.mark.parametrize("keys", [("listener_id",), ()])
def test_two_sessions(spark, keys):
    labelled = ses.detect_sessions(plays(spark, TWO_EVENINGS), keys=keys)
    summary = ses.session_summary(labelled, keys=keys)
    rows = collect(summary, "session_id")
    assert [(r["tracks"], r["artists"]) for r in rows] == [(3, 2), (2, 2)]
    assert [(r["session_start"].hour, r["session_start"].minute) for r in rows] == [(22, 45), (7, 28)]
    assert [r["length_minutes"] for r in rows] == pytest.approx([55, 5])
    stats = ses.session_statistics(summary, keys=keys).first()
    assert stats.avg_session_length == pytest.approx(30) and stats.median_session_length == pytest.approx(30)
    assert stats.avg_tracks_per_session == pytest.approx(2.5) and stats.avg_artists_per_session == pytest.approx(2)
    assert ses.artist_continuity(plays(spark, TWO_EVENINGS), keys=keys).first().avg_artist_continuity == pytest.approx(1 / 4)
    assert collect(ses.session_table(plays(spark, TWO_EVENINGS), keys=keys), "session_id") == rows
    assert ses.session_artist_variety(summary, keys=keys).first().avg_unique_artists_ratio == pytest.approx(5 / 6)
    hist = {r.bin: r.sessions for r in ses.session_length_histogram(summary, keys=keys).collect()}
    assert hist == {"0-15min": 1, "15-30min": 0, "30-60min": 1, "60-120min": 0, "120-240min": 0, "240min+": 0}
    days = {r.weekday_name: r.sessions for r in ses.session_starts_by_weekday(summary, keys=keys).collect()}
    assert days["Saturday"] == 1 and days["Monday"] == 1 and sum(days.values()) == 2


# End time, energy, tempo, then the label with and without audio features.
CONTEXT_CASES = [("2023-06-06 08:15", 0.2, 90.0, "commute", "commute"), ("2023-06-06 14:00", 0.65, 110.0, "work", "work"),
                 ("2023-06-06 18:30", 0.75, 130.0, "workout", "commute"), ("2023-06-07 23:10", 0.1, 60.0, "relaxation", "relaxation"),
                 ("2023-06-08 03:00", 0.5, 100.0, "other", "other"), ("2023-06-11 22:00", 0.75, 100.0, "party", "party")]


def test_context_labels(spark):
    base = plays(spark, [(t, "A", f"T{i}", 200000, f"id{i}") for i, (t, *_r) in enumerate(CONTEXT_CASES)])
    a = audio(spark, [(f"id{i}", e, 0.5, tempo, 0.5) for i, (_t, e, tempo, *_r) in enumerate(CONTEXT_CASES)])
    enriched = en.enrich_audio_features(base, a)
    assert [r.context for r in cx.categorize_contexts(enriched).orderBy("end_time").collect()] == [c[3] for c in CONTEXT_CASES]
    assert [r.context for r in cx.categorize_contexts_by_time(base).orderBy("end_time").collect()] == [c[4] for c in CONTEXT_CASES]
    shares = cx.context_distribution(cx.categorize_contexts(enriched)).collect()
    assert sorted(r.proportion for r in shares) == pytest.approx([1 / 6] * 6)


def test_skip_threshold_and_null_duration(spark):
    df = plays(spark, [("2023-01-01 10:00", "A", "x", 30000), ("2023-01-01 10:01", "A", "x", 30001),
                       ("2023-01-01 10:02", "A", "x", None)])
    assert [r.ms_played for r in drop_skips(df).collect()] == [30001]
    from encore.operators.catalog import play_totals, song_play_stats
    stats = song_play_stats(df).first()
    assert stats.play_count == 3 and stats.total_ms_played == 60001
    assert play_totals(song_play_stats(df)).first().total_plays == 3


def test_null_artist_counts_in_totals_not_rankings(spark):
    df = plays(spark, [("2023-01-01 10:00", None, "x", 40000), ("2023-01-01 11:00", "B", "y", 40000)])
    assert pat.basic_stats(df).first().total_songs_played == 2
    assert [r.artist_name for r in rk.top_artists_by_count(df).collect()] == ["B"]
    flags = {r.artist_name: r.is_first_listen for r in disc.flag_first_listens(df).collect()}
    assert flags == {None: False, "B": True}


def test_tie_at_limit_keeps_smaller_name(spark):
    df = plays(spark, [("2023-01-01 10:00", "Zed", "x", 40000), ("2023-01-01 11:00", "Amy", "y", 40000),
                       ("2023-01-01 12:00", "Bob", "z", 90000)])
    top = collect(rk.top_artists_by_count(df, limit=2), "rank")
    assert [r["artist_name"] for r in top] == ["Amy", "Bob"]


def test_missing_weekday_is_null_and_absent_from_heatmap(spark):
    df = plays(spark, [("2023-01-02 10:00", "A", "x", 60000)])   # a Monday only
    days = collect(pat.listening_by_weekday(df), "weekday")
    assert len(days) == 7 and days[0]["minutes_played"] == 1.0
    assert all(d["minutes_played"] is None for d in days[1:])
    heat = pat.listening_heatmap(df).collect()
    assert len(heat) == 1 and heat[0].h10 == 1.0 and heat[0].h11 == 0.0
    long = pat.listening_heatmap_long(pat.listening_heatmap(df))
    assert long.count() == 24


def test_day_counts_differ_between_overview_and_coverage(spark):
    df = plays(spark, [("2023-01-01 23:00", "A", "x", 60000), ("2023-01-03 01:00", "B", "y", 60000)])
    assert pat.basic_stats(df).first().date_range_days == 1
    cov = stk.activity_coverage(df).first()
    assert cov.total_days_range == 3 and cov.days_with_activity == 2


def test_one_title_two_artists(spark):
    df = plays(spark, [("2023-01-01 10:00", "A", "Song", 60000), ("2023-01-01 11:00", "B", "Song", 60000)])
    assert pat.basic_stats(df).first().unique_tracks == 1
    assert rk.top_tracks_by_count(df).count() == 2


def test_tied_first_listens_both_flagged(spark):
    df = plays(spark, [("2023-01-01 10:00", "A", "x", 60000), ("2023-01-01 10:00", "A", "y", 60000),
                       ("2023-01-01 11:00", "A", "z", 60000)])
    assert sorted(r.is_first_listen for r in disc.flag_first_listens(df).collect()) == [False, True, True]


def test_gap_of_exactly_thirty_minutes_continues(spark):
    df = plays(spark, [("2023-01-01 10:00:00", "A", "x", 60000), ("2023-01-01 10:30:00", "A", "y", 60000),
                       ("2023-01-01 11:00:01", "A", "z", 60000)])
    rows = collect(ses.detect_sessions(df), "end_time")
    assert [r["session_id"] for r in rows] == [0, 0, 1]
    assert [r["new_session"] for r in rows] == [True, False, True]
    assert rows[0]["gap_minutes"] is None and rows[2]["gap_minutes"] == pytest.approx(30 + 1 / 60)


@pytest.mark.parametrize("artists_seq,expected", [
    ("A", "mixed"), ("AAAA", "single_artist"), ("AABB", "album_listening"), ("ABCDA", "mixed"),
    ("AB", "variety")])
def test_session_types(spark, artists_seq, expected):
    rows = [(f"2023-01-01 10:{i:02d}", a, f"t{i}", 60000) for i, a in enumerate(artists_seq)]
    summary = ses.session_summary(ses.detect_sessions(plays(spark, rows)))
    assert [r.session_type for r in ses.session_types(summary).collect()] == [expected]


def test_mood_edges(spark):
    df = plays(spark, [("2023-01-01 10:00", "A", "x", 60000, "t1"), ("2023-01-01 11:00", "A", "y", 60000, "t2")])
    a = audio(spark, [("t1", 0.5, 0.5, 100.0, 0.5), ("t2", float("nan"), 0.9, 100.0, 0.5)])
    moods = [r.mood for r in au.classify_moods(en.enrich_audio_features(df, a)).orderBy("end_time").collect()]
    assert moods == ["Sad", None]


def test_context_edges(spark):
    df = plays(spark, [("2023-01-02 12:00", "A", "x", 60000, "t1"), ("2023-01-02 12:30", "A", "y", 60000, "t9"),
                       ("2023-01-07 20:00", "A", "z", 60000, "t2"), ("2023-01-07 21:00", "A", "w", 60000, "t2")])
    a = audio(spark, [("t1", 0.7, 0.5, 100.0, 0.5), ("t2", 0.8, 0.5, 140.0, 0.5)])
    labels = [r.context for r in cx.categorize_contexts(en.enrich_audio_features(df, a)).orderBy("end_time").collect()]
    assert labels == ["other", "other", "workout", "party"]
    assert cx.suggest_for_context(cx.categorize_contexts(en.enrich_audio_features(df, a)), "nap").count() == 0


def test_enrichment_keeps_rows_with_odd_dimensions(spark):
    df = plays(spark, [("2023-01-01 10:00", "A", "x", 60000, "t1"), ("2023-01-01 11:00", "A", "y", 60000, "t2"),
                       ("2023-01-01 12:00", "A", "z", 60000, "t3"), ("2023-01-01 13:00", "A", "w", 60000, None)])
    t = tracks(spark, [("t1", ["a1"]), ("t1", ["a1"]), ("t2", ["nobody"]), ("t3", [])])
    a = artists(spark, [("a1", ["pop"]), ("a1", ["pop", "rock"])])
    out = collect(en.enrich_genres(df, t, a), "end_time")
    assert len(out) == 4
    assert out[0]["genres"] in (["pop"], ["pop", "rock"])
    assert [r["genres"] for r in out[1:]] == [[], [], []]




def test_tokenizer(spark):
    # Lyrics text made up for the test.
    df = spark.createDataFrame([("A", "x", "Don't stop, CAFÉ a_b 42!　x y\x1cz\tw")],
                               "artist_name string, track_name string, lyrics string")
    words = ly.tokenize_lyrics(df).first().words
    assert words == ["dont", "stop", "café", "a_b", "42", "x", "y", "z", "w"]


def test_all_skips_keep_schemas(spark):
    df = kept_plays(plays(spark, [("2023-01-01 10:00", "A", "x", 1000)]))
    assert pat.basic_stats(df).count() == 0
    overall = pat.basic_stats(df, keys=()).first()
    assert overall.total_songs_played == 0 and overall.start_date is None
    assert ses.session_summary(ses.detect_sessions(df)).count() == 0
    assert stk.longest_streak(df).count() == 0


def test_streak_tie_takes_earlier_run(spark):
    df = plays(spark, [("2023-01-01 10:00", "A", "x", 60000), ("2023-01-02 10:00", "A", "x", 60000),
                       ("2023-01-10 10:00", "A", "x", 60000), ("2023-01-11 10:00", "A", "x", 60000)])
    row = stk.longest_streak(df).first()
    assert row.longest_streak == 2 and row.longest_streak_start == date(2023, 1, 1)


def test_bin_edge_and_start_rollover(spark):
    df = plays(spark, [("2023-01-01 00:02", "A", "x", 240000),
                       ("2023-02-01 10:15", "A", "x", 60000), ("2023-02-01 10:29", "A", "y", 60000)])
    summary = ses.session_summary(ses.detect_sessions(df))
    rows = collect(summary, "session_id")
    assert rows[0]["session_start"] == datetime(2022, 12, 31, 23, 58)
    assert rows[1]["length_minutes"] == pytest.approx(15.0)
    hours = {r.hour: r.sessions for r in ses.session_starts_by_hour(summary).collect()}
    months = {r.month: r.sessions for r in ses.session_starts_by_month(summary).collect()}
    assert hours[23] == 1 and months[12] == 1 and months[2] == 1
    hist = {r.bin: r.sessions for r in ses.session_length_histogram(summary).collect()}
    assert hist["15-30min"] == 1 and hist["0-15min"] == 1


def test_calendar_ignores_session_zone(spark):
    df = plays(spark, [("2024-03-10 02:30", "A", "x", 60000)])
    row = with_calendar(df).first()
    assert (row.hour, row.weekday, row.weekday_name, row.month_name) == (2, 6, "Sunday", "March")
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    gap = ses.detect_sessions(plays(spark, [("2024-03-10 01:58", "A", "x", 60000),
                                            ("2024-03-10 02:01", "A", "y", 60000)]))
    assert sorted(r.gap_minutes or 0 for r in gap.collect()) == [0, pytest.approx(3.0)]
