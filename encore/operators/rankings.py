"""Top-k rankings.

Every ranking aggregates first (partial aggregation before the shuffle) and only then ranks, so
the ranked set per key is one row per distinct entity, never the raw plays. Ranks are 1-based.
Ties go to the measure descending, then the grouping columns ascending (code-point order), and
time measures rank by integer milliseconds, not by rounded hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import hours, minutes
from encore.operators.prepare import LISTENER, number_of_plays


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """At most ``n`` rows per key in ``order``, with a ``rank`` column.

    Per key this is ``row_number() <= n``, which Spark plans as a window group limit; with no
    key it is a global ordered limit, and the rank is numbered over those ``n`` rows only.
    """
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _ranked(df: DataFrame, keys: Sequence[str], group: Sequence[str], measure: Column,
            measure_name: str, n: int, summed: bool = False) -> DataFrame:
    """Rank ``group`` by an aggregate ``measure``, or by a column if ``df`` is ``summed`` to one row each."""
    measured = measure.alias(measure_name)
    agg = df.select(*keys, *group, measured) if summed else df.groupBy(*keys, *group).agg(measured)
    order = [F.col(measure_name).desc(), *[F.col(g).asc() for g in group]]
    return top_k(agg, keys, order, n)


def top_artists_by_count(kept: DataFrame, limit: int = 10, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Most played artists by number of kept plays; null artists left out."""
    ranked = _ranked(kept.where(F.col("artist_name").isNotNull()), keys, ["artist_name"],
                     number_of_plays(kept), "play_count", limit)
    return ranked.select(*keys, "rank", "artist_name", "play_count")


def top_artists_by_time(kept: DataFrame, limit: int = 10, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Artists with the most time listened, as hours."""
    ranked = _ranked(kept.where(F.col("artist_name").isNotNull()), keys, ["artist_name"],
                     F.sum("ms_played"), "_ms", limit)
    return ranked.select(*keys, "rank", "artist_name", hours(F.col("_ms")).alias("hours_played"))


def _songs(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("track_name").isNotNull() & F.col("artist_name").isNotNull())


def top_tracks_by_count(kept: DataFrame, limit: int = 10, keys: Sequence[str] = LISTENER,
                        summed: bool = False) -> DataFrame:
    """Most played songs, a song being a (title, artist) pair.

    ``summed`` says that ``kept`` is a rollup with one row per key and song, which is ranked as it is.
    """
    ranked = _ranked(_songs(kept), keys, ["track_name", "artist_name"],
                     F.col("plays") if summed else number_of_plays(kept), "play_count", limit, summed)
    return ranked.select(*keys, "rank", "track_name", "artist_name", "play_count")


def top_tracks_by_time(kept: DataFrame, limit: int = 10, keys: Sequence[str] = LISTENER,
                       summed: bool = False) -> DataFrame:
    """Songs with the most time listened, as hours; ``summed`` as in :func:`top_tracks_by_count`."""
    ranked = _ranked(_songs(kept), keys, ["track_name", "artist_name"],
                     F.col("ms_played") if summed else F.sum("ms_played"), "_ms", limit, summed)
    return ranked.select(*keys, "rank", "track_name", "artist_name",
                         hours(F.col("_ms")).alias("hours_played"))


def top_genres_by_count(genre_rows: DataFrame, limit: int = 10, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Most played genres over play-genre rows (a play counts once per genre)."""
    ranked = _ranked(genre_rows, keys, ["genre"], F.count("*"), "play_count", limit)
    return ranked.select(*keys, "rank", "genre", "play_count")


def top_genres_by_time(genre_rows: DataFrame, limit: int = 10, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Genres with the most time, a play counting in full for each of its genres."""
    ranked = _ranked(genre_rows, keys, ["genre"], F.sum("ms_played"), "_ms", limit)
    return ranked.select(*keys, "rank", "genre", hours(F.col("_ms")).alias("hours_played"))


def global_top_artists(kept: DataFrame, limit: int = 10) -> DataFrame:
    """Most played artists over all listeners, with how many listeners played each.

    The distinct listener count is planned as a two-level aggregation keyed by
    (artist, listener) first, so a very popular artist is combined map-side before any shuffle.
    """
    agg = (kept.where(F.col("artist_name").isNotNull())
           .groupBy("artist_name")
           .agg(F.count("*").alias("play_count"), F.countDistinct("listener_id").alias("listeners")))
    ranked = top_k(agg, (), [F.col("play_count").desc(), F.col("artist_name").asc()], limit)
    return ranked.select("rank", "artist_name", "play_count", "listeners")


def global_top_tracks(kept: DataFrame, limit: int = 10) -> DataFrame:
    """Songs with the most hours over all listeners."""
    agg = _songs(kept).groupBy("track_name", "artist_name").agg(
        F.sum("ms_played").alias("_ms"), F.count("*").alias("play_count"))
    ranked = top_k(agg, (), [F.col("_ms").desc(), F.col("track_name").asc(),
                             F.col("artist_name").asc()], limit)
    return ranked.select("rank", "track_name", "artist_name", hours(F.col("_ms")).alias("hours_played"),
                         "play_count")


def global_top_genres_by_time(genre_rows: DataFrame, limit: int = 10) -> DataFrame:
    """Genres with the most hours over all listeners."""
    return top_genres_by_time(genre_rows, limit, keys=())


def peak_hours(kept: DataFrame, limit: int = 5, keys: Sequence[str] = LISTENER) -> DataFrame:
    """The hours of day with the most minutes listened."""
    agg = kept.groupBy(*keys, F.hour("end_time").alias("hour")).agg(F.sum("ms_played").alias("_ms"))
    ranked = top_k(agg, keys, [F.col("_ms").desc(), F.col("hour").asc()], limit)
    return ranked.select(*keys, "rank", "hour", minutes(F.col("_ms")).alias("minutes_played"))


def ranked_weekdays(by_weekday: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """All seven weekdays by minutes listened, descending, silent days last."""
    ranked = top_k(by_weekday, keys, [F.col("minutes_played").desc_nulls_last(),
                                      F.col("weekday").asc()], 7)
    return ranked.select(*keys, "rank", "weekday", "weekday_name", "minutes_played")
