"""Builders of small play tables for tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from encore.tables import ARTISTS, AUDIO_FEATURES, PLAYS, TRACKS


def ts(text: str) -> datetime:
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(text, fmt)


def plays(spark: SparkSession, rows, listener_id: int = 1) -> DataFrame:
    """Rows of (end_time text, artist, track, ms_played[, track_id]); listener fixed unless given."""
    out = []
    for r in rows:
        if len(r) == 6:
            out.append((r[0], ts(r[1]) if r[1] else None, r[2], r[3], r[4], r[5]))
        else:
            end, artist, track, ms = r[:4]
            tid = r[4] if len(r) > 4 else None
            out.append((listener_id, ts(end) if end else None, artist, track, ms, tid))
    return spark.createDataFrame(out, PLAYS)


def tracks(spark: SparkSession, rows) -> DataFrame:
    """Rows of (track_id, artist_ids)."""
    return spark.createDataFrame([(t, f"title {t}", "artist", ids, 1000) for t, ids in rows], TRACKS)


def artists(spark: SparkSession, rows) -> DataFrame:
    """Rows of (artist_id, genres)."""
    return spark.createDataFrame([(a, f"name {a}", g, 50) for a, g in rows], ARTISTS)


def audio(spark: SparkSession, rows) -> DataFrame:
    """Rows of (track_id, energy, valence, tempo, danceability); other features fixed."""
    return spark.createDataFrame(
        [(t, d, e, 5, -6.0, 1, 0.1, 0.2, 0.0, 0.1, v, tempo, 1000, 4) for t, e, v, tempo, d in rows],
        AUDIO_FEATURES)


def collect(df: DataFrame, *order: str) -> list[dict]:
    rows = df.orderBy(*order).collect() if order else df.collect()
    return [r.asDict() for r in rows]
