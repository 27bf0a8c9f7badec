"""Export files, song catalogue outputs and the resumable lyrics lookup."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from encore.operators.catalog import match_lyrics
from encore.plans import builds
from encore.sources import songs as sg
from encore.tables import HISTORY_FILES, LYRICS_HITS

# Export bodies made up for the test: sound, single-object, empty, truncated, mistyped.
GOOD = json.dumps([{"endTime": "2023-01-01 10:00", "artistName": "Ä", "trackName": "x", "msPlayed": 40000},
                   {"endTime": "2023-01-01 10:05:30", "artistName": "B", "trackName": "y", "msPlayed": 1000,
                    "trackId": "t1"}])
OBJECT = json.dumps({"endTime": "2023-01-02 10:00", "artistName": "C", "trackName": "z", "msPlayed": 50000})
EMPTY = "[]"
TRUNCATED = GOOD[:-20]
BAD_MS = json.dumps([{"endTime": "2023-01-01 10:00", "artistName": "D", "trackName": "w", "msPlayed": "n/a"}])
BAD_TIME = json.dumps([{"endTime": "yesterday", "artistName": "E", "trackName": "v", "msPlayed": 1}])


@pytest.fixture
def uploads(spark):
    rows = [(1, 10, "StreamingHistory0.json", GOOD), (2, 10, "StreamingHistory1.json", OBJECT),
            (3, 10, "StreamingHistory2.json", EMPTY), (4, 11, "StreamingHistory_music_0.json", TRUNCATED),
            (5, 11, "StreamingHistory3.json", BAD_MS), (6, 11, "StreamingHistory4.json", BAD_TIME),
            (7, 11, "streaminghistory5.JSON", GOOD), (8, 11, "StreamingHistory0.json.bak", GOOD),
            (9, 12, "Userdata.json", json.dumps({"userName": "u"})), (10, 12, "play_stats.json", GOOD)]
    from datetime import datetime
    return spark.createDataFrame([(u, lid, n, datetime(2025, 1, 1), b) for u, lid, n, b in rows], HISTORY_FILES)


def test_ingest_writes_partitioned_table_and_fails_when_empty(spark, uploads, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    audit = builds.ingest_uploads(uploads, out)
    assert audit.count() == 6
    loaded = spark.read.parquet(os.path.join(out, "plays"))
    assert {"year", "month"} <= set(loaded.columns) and loaded.count() == 3
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.columns == uploads.columns
    assert {r.upload_id: r.body for r in quarantine.collect()} == {4: TRUNCATED, 5: BAD_MS, 6: BAD_TIME}
    with pytest.raises(ValueError):
        builds.ingest_uploads(uploads.where(F.col("upload_id").isin(3, 4)), os.path.join(scratch_dir, "none"))


def test_song_catalog_export_round_trip(spark, uploads, scratch_dir):
    out = os.path.join(scratch_dir, "songs")
    stats = {(r.artist_name, r.track_name): (r.play_count, r.total_ms_played)
             for r in builds.export_song_catalog(uploads, out).collect()}
    # GOOD twice (StreamingHistory0 and .bak is excluded; play_stats.json excluded), OBJECT, Userdata.
    assert stats[("Ä", "x")] == (1, 40000) and stats[("C", "z")] == (1, 50000)
    assert stats[(None, None)] == (1, 0)
    assert ("E", "v") in stats   # the end time is not read here, so that upload is sound
    assert ("D", "w") not in stats
    catalog = sg.read_song_catalog(spark, os.path.join(out, "unique_songs"))
    assert catalog.count() == len(stats)
    raw = open(next(os.path.join(out, "unique_songs", f) for f in os.listdir(os.path.join(out, "unique_songs"))
                    if f.endswith(".json") and os.path.getsize(os.path.join(out, "unique_songs", f)) > 0)).read()
    assert "\\u" not in raw
    totals = spark.read.json(os.path.join(out, "play_stats", "totals")).first()
    assert totals.totalUniqueSongs == len(stats) and totals.totalPlays == sum(p for p, _ in stats.values())


@pytest.fixture
def lyrics_case(spark):
    songs = spark.createDataFrame([("Artist 1", "Song A"), ("Artist 2", "Song B"), ("Ab", "Song C"),
                                   ("", "Song A"), ("Nobody", "Song D")] +
                                  [(f"Band {i}", f"Tune {i}") for i in range(25)],
                                  "artist_name string, track_name string")
    hits = spark.createDataFrame([
        (1, "SONG A", "ARTIST 1 & Guest", "u1", 2), (2, "song a", "The Artist 1 Band", "u2", 1),
        (3, "Song B", "Cover Band", "u3", 1), (4, "SONG C", "ab", "u4", 3), (5, "SONG C", None, "u5", 1),
        (6, "Song D (Live)", "Nobody", "u6", 1)] + [(100 + i, f"TUNE {i}", f"band {i}", f"t{i}", 1) for i in range(25)],
        LYRICS_HITS)
    return songs, hits


def test_lyrics_match_rules(spark, lyrics_case):
    songs, hits = lyrics_case
    got = {(r.artist_name, r.track_name): r.song_id for r in match_lyrics(songs, hits).collect()}
    assert got[("Artist 1", "Song A")] == 2
    assert got[("Artist 2", "Song B")] is None
    assert got[("Ab", "Song C")] == 4
    assert got[("", "Song A")] == 2
    assert got[("Nobody", "Song D")] is None
    assert got[("Band 7", "Tune 7")] == 107


def test_lyrics_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    name = lambda: "".join(rng.choices("abÄ ", k=rng.randrange(6)))
    songs = sorted({(name(), rng.choice("XyZ")) for _ in range(300)})
    hits = [(i, rng.choice("xYz"), None if rng.random() < 0.1 else name() + name(), f"u{i}", rng.randrange(3)) for i in range(300)]
    got = {(r.artist_name, r.track_name): r.song_id for r in match_lyrics(
        spark.createDataFrame(songs, "artist_name string, track_name string"), spark.createDataFrame(hits, LYRICS_HITS)).collect()}
    assert got == {(a, t): min([(rank, i) for i, title, by, _, rank in hits if title.lower() == t.lower() and by is not None and a.lower() in by.lower()],
                               default=(0, None))[1] for a, t in songs}


def test_lyrics_export_resumes_without_repeats(spark, lyrics_case, scratch_dir):
    songs, hits = lyrics_case
    path = os.path.join(scratch_dir, "lyrics_info")
    first = sg.export_lyrics_info(songs, hits, path, batch_size=10, batches_per_commit=1, max_commits=1)
    assert first == 10
    assert spark.read.schema(sg.LYRICS_INFO).json(path).count() == 10
    rest = sg.export_lyrics_info(songs, hits, path, batch_size=10, batches_per_commit=1)
    assert rest == songs.count() - 10
    saved = spark.read.schema(sg.LYRICS_INFO).json(path)
    assert saved.count() == songs.count()
    assert saved.select("artist_name", "track_name").distinct().count() == songs.count()
    assert sg.export_lyrics_info(songs, hits, path) == 0
    assert saved.count() == songs.count()


def test_saved_lyrics_file_reads_nested_field(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lyrics.json")
    # Lyrics entries made up for the test.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"artistName": "A", "trackName": "x", "lyricsInfo": {"lyrics": "la la"}}) + "\n")
        fh.write(json.dumps({"artistName": "B", "trackName": "y", "lyricsInfo": None}) + "\n")
    from encore.operators import lyrics as ly
    entries = sg.read_lyrics(spark, path)
    assert entries.columns == ["artist_name", "track_name", "lyrics"]
    assert ly.word_frequencies(ly.tokenize_lyrics(entries)).collect()[0].word_count == 2


def _export_folder(scratch_dir, files):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    for name, body in files:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    return folder


def test_parse_end_time(spark):
    from encore.functions.calendar import parse_end_time
    df = spark.createDataFrame([("2023-05-01 07:08",), ("2023-05-01 07:08:09",), ("soon",)], "t string")
    got = [r[0] for r in df.select(parse_end_time(F.col("t"))).collect()]
    assert [str(v) if v else None for v in got] == ["2023-05-01 07:08:00", "2023-05-01 07:08:09", None]
