"""Overview and time-of-day / calendar patterns of kept plays.

Fixed domains (seven weekdays, 24 hours) are built by conditional aggregation in the same
grouping pass and then spread into rows, so no domain table is ever joined or crossed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import WEEKDAY_NAMES, hours, minutes, weekday_name_of, whole_days_between
from encore.operators.prepare import LISTENER, number_of_plays


def basic_stats(kept: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """One overview row per key: plays, distinct titles and artists, hours, date range, daily hours.

    ``unique_tracks`` counts titles alone. ``date_range_days`` counts whole 24-hour periods from
    the first to the last end time, and the daily average is 0 when it is 0.
    """
    agg = kept.groupBy(*keys).agg(
        number_of_plays(kept).alias("total_songs_played"),
        F.countDistinct("track_name").alias("unique_tracks"),
        F.countDistinct("artist_name").alias("unique_artists"),
        F.sum("ms_played").alias("_ms"),
        F.min("end_time").alias("_first"),
        F.max("last_end_time" if "last_end_time" in kept.columns else "end_time").alias("_last"),
    )
    days = whole_days_between(F.col("_first"), F.col("_last"))
    total_hours = F.coalesce(hours(F.col("_ms")), F.lit(0.0))
    return agg.select(
        *keys,
        "total_songs_played",
        "unique_tracks",
        "unique_artists",
        total_hours.alias("total_listening_hours"),
        F.coalesce(days, F.lit(0)).cast("bigint").alias("date_range_days"),
        F.when(F.coalesce(days, F.lit(0)) > 0, total_hours / days).otherwise(F.lit(0.0))
        .alias("avg_daily_hours"),
        F.to_date("_first").alias("start_date"),
        F.to_date("_last").alias("end_date"),
    )


def listening_by_hour(kept: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Minutes per hour of day; only hours that occur."""
    return (kept.groupBy(*keys, F.hour("end_time").alias("hour"))
            .agg(minutes(F.sum("ms_played")).alias("minutes_played")))


def listening_by_weekday(kept: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Minutes per weekday, always seven rows per key, Monday first; a silent day is null."""
    wd = F.weekday("end_time")
    sums = kept.groupBy(*keys).agg(
        *[F.sum(F.when(wd == d, F.col("ms_played"))).alias(f"_d{d}") for d in range(7)])
    rows = F.array(*[
        F.struct(F.lit(d).alias("weekday"), F.lit(name).alias("weekday_name"),
                 minutes(F.col(f"_d{d}")).alias("minutes_played"))
        for d, name in enumerate(WEEKDAY_NAMES)])
    return sums.select(*keys, F.inline(rows))


def listening_by_month(kept: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Hours per calendar month."""
    return (kept.groupBy(*keys, F.year("end_time").alias("year"), F.month("end_time").alias("month"))
            .agg(hours(F.sum("ms_played")).alias("hours_played"))
            .withColumn("month_name", F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM"))
            .select(*keys, "year", "month", "month_name", "hours_played"))


def hourly_rollup(kept: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Kept plays summed per key and clock hour, in the play table's own columns.

    ``end_time`` becomes the start of the play's hour and ``ms_played`` the hour's total
    (``plays`` counts the rows). Every operator that reads only the hour, weekday, date or
    month of ``end_time`` and sums ``ms_played`` (the time patterns, the heatmap, activity
    coverage and streaks) gives the same answer on this table as on the plays, from at most
    one row per key and hour instead of one per play.
    """
    t = F.col("end_time")
    hour_start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return (kept.where(t.isNotNull())
            .groupBy(*keys, hour_start.alias("end_time"))
            .agg(F.sum("ms_played").alias("ms_played"), F.count("*").alias("plays")))


def song_rollup(kept: DataFrame, keys: Sequence[str] = LISTENER, monthly: bool = True) -> DataFrame:
    """Kept plays summed per key, calendar month and song, in the play table's own columns.

    ``end_time`` becomes the song's first end time of the month and ``ms_played`` its total there
    (``plays`` counts the rows, ``last_end_time`` is the last). The overview, the monthly artists
    and the artist and track rankings are the same on this table as on the plays. Without
    ``monthly`` a song has one row per key, which serves all of these but the monthly artists.
    """
    t = F.col("end_time")
    months = [F.year(t).alias("_year"), F.month(t).alias("_month")] if monthly else []
    return (kept.groupBy(*keys, *months, "artist_name", "track_name")
            .agg(F.min(t).alias("end_time"), F.max(t).alias("last_end_time"), F.sum("ms_played").alias("ms_played"), F.count("*").alias("plays"))
            .drop("_year", "_month"))


HOUR_COLUMNS = [f"h{h:02d}" for h in range(24)]


def listening_heatmap(kept: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Minutes by weekday x hour: one row per weekday that occurs, columns ``h00``..``h23``.

    All 24 columns are always present and empty cells are 0.
    """
    hr = F.hour("end_time")
    wide = kept.groupBy(*keys, F.weekday("end_time").alias("weekday")).agg(
        *[F.sum(F.when(hr == h, F.col("ms_played"))).alias(c) for h, c in enumerate(HOUR_COLUMNS)])
    return wide.select(
        *keys, "weekday", weekday_name_of(F.col("weekday")).alias("weekday_name"),
        *[F.coalesce(minutes(F.col(c)), F.lit(0.0)).alias(c) for c in HOUR_COLUMNS])


def unpivot_matrix(wide: DataFrame, ids: Sequence[str], columns: Sequence[str],
                   variable: str, value: str) -> DataFrame:
    """Turn a wide matrix into long rows, one per id row and column, zero cells kept."""
    return wide.unpivot(list(ids), list(columns), variable, value)


def listening_heatmap_long(heatmap: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """The weekday x hour heatmap as long rows with an integer ``hour``."""
    long = unpivot_matrix(heatmap, [*keys, "weekday", "weekday_name"], HOUR_COLUMNS,
                          "_col", "minutes_played")
    return long.select(*keys, "weekday", "weekday_name",
                       F.substring("_col", 2, 2).cast("int").alias("hour"), "minutes_played")
