"""Per-listener and per-month profiles that combine several results in one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import hours
from encore.operators.discovery import monthly_first_listens
from encore.operators.prepare import LISTENER, join_on_keys
from encore.operators.rankings import top_artists_by_time
from encore.operators.sessions import session_statistics


def monthly_listening_profile(kept: DataFrame, genre_rows: DataFrame,
                              keys: Sequence[str] = LISTENER) -> DataFrame:
    """Plays, hours, distinct artists and genres, and artist discovery per month.

    ``kept`` is the kept plays and ``genre_rows`` their play-genre rows
    (:func:`encore.operators.enrich.explode_genres`). Plays, hours and artists come from one
    aggregation over the plays, first listens from :func:`monthly_first_listens` (aggregates
    only, no join of plays back to their artists), genres from the genre rows; a month without
    genres has 0. Only the genre rows need the catalogue, so the plays are not joined to it for
    the other measures.
    """
    month = [*keys, F.year("end_time").alias("year"), F.month("end_time").alias("month")]
    on = [*keys, "year", "month"]
    base = kept.groupBy(*month).agg(
        F.count("*").alias("plays"),
        hours(F.sum("ms_played")).alias("hours_played"),
        F.countDistinct("artist_name").alias("unique_artists"))
    firsts = monthly_first_listens(kept, "artist_name", keys)
    genres = genre_rows.groupBy(*month).agg(F.countDistinct("genre").alias("unique_genres"))
    joined = base.join(firsts, on, "left").join(genres, on, "left")
    return joined.select(*on, "plays", "hours_played", "unique_artists",
                         F.coalesce(F.col("unique_genres"), F.lit(0)).alias("unique_genres"),
                         (F.coalesce(F.col("first_listens"), F.lit(0)) / F.col("plays")).alias("discovery_ratio"))


def listener_overview(kept: DataFrame, session_table: DataFrame,
                      keys: Sequence[str] = LISTENER) -> DataFrame:
    """Totals, active days, longest streak, sessions and favourite artist, one row per key.

    Totals, active days and the streak come from one daily rollup: the streak window runs over
    at most one row per key and day and carries each day's plays and milliseconds, so one pass
    over the plays serves all three.
    """
    daily = kept.groupBy(*keys, F.to_date("end_time").alias("date")).agg(
        F.count("*").alias("_plays"), F.sum("ms_played").alias("_ms"))
    w = Window.partitionBy(*keys).orderBy("date")
    runs = (daily.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(w)))
            .groupBy(*keys, "_run")
            .agg(F.count("*").alias("_len"), F.sum("_plays").alias("_plays"), F.sum("_ms").alias("_ms")))
    totals = runs.groupBy(*keys).agg(
        F.sum("_plays").alias("total_songs_played"),
        hours(F.sum("_ms")).alias("total_listening_hours"),
        F.sum("_len").alias("days_with_activity"),
        F.max("_len").cast("int").alias("longest_streak"))
    sessions = session_statistics(session_table, keys).select(*keys, "total_sessions", "avg_session_length")
    top = top_artists_by_time(kept, 1, keys).select(*keys, F.col("artist_name").alias("top_artist"))
    out = totals
    for part in (sessions, top):
        out = join_on_keys(out, part, keys, "left")
    return out.select(*keys, "total_songs_played", "total_listening_hours", "days_with_activity",
                      "longest_streak", "total_sessions", "avg_session_length", "top_artist")
