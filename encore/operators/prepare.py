"""Play-table preparation: skip filter, kept plays, calendar and duration columns, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import hours, minutes

LISTENER = ("listener_id",)
PLAY_COLUMNS = ["listener_id", "end_time", "artist_name", "track_name", "ms_played", "track_id"]
SKIP_MS = 30_000


def drop_skips(plays: DataFrame, min_ms: int = SKIP_MS) -> DataFrame:
    """Plays listened to for strictly more than ``min_ms``; a null duration is dropped too."""
    return plays.where(F.col("ms_played") > F.lit(min_ms))


def kept_plays(plays: DataFrame, min_ms: int = SKIP_MS) -> DataFrame:
    """The plays every listening analysis reads: no skips, and a known end time."""
    return drop_skips(plays, min_ms).where(F.col("end_time").isNotNull())


def with_calendar(plays: DataFrame, ts: str = "end_time") -> DataFrame:
    """Add date, year, month, month_name, day, weekday (Monday 0), weekday_name and hour."""
    t = F.col(ts)
    return plays.withColumns({
        "date": F.to_date(t),
        "year": F.year(t),
        "month": F.month(t),
        "month_name": F.date_format(t, "MMMM"),
        "day": F.dayofmonth(t),
        "weekday": F.weekday(t),
        "weekday_name": F.date_format(t, "EEEE"),
        "hour": F.hour(t),
    })


def with_durations(plays: DataFrame) -> DataFrame:
    """Add minutes_played and hours_played as doubles (null when ms_played is null)."""
    return plays.withColumns({
        "minutes_played": minutes(F.col("ms_played")),
        "hours_played": hours(F.col("ms_played")),
    })


def with_labels(plays: DataFrame) -> DataFrame:
    """Add report keys: ``track_label`` as ``Title - Artist`` and ``year_month`` as ``YYYY-MM``."""
    return plays.withColumns({
        "track_label": F.concat(F.col("track_name"), F.lit(" - "), F.col("artist_name")),
        "year_month": F.format_string("%04d-%02d", F.year("end_time"), F.month("end_time")),
    })


def number_of_plays(rows: DataFrame) -> Column:
    """Aggregate that counts plays, also over a rollup, whose rows stand for ``plays`` each."""
    return F.sum("plays") if "plays" in rows.columns else F.count("*")


def most_alike(rows: DataFrame, *columns: str | Column) -> int:
    """The most rows that agree in ``columns``. Runs one aggregate, combined map-side, and returns a number."""
    return rows.groupBy(*columns).agg(F.count("*").alias("_n")).agg(F.max("_n")).first()[0] or 0


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two per-key results on ``keys``; with no keys, ``right`` is a single summary row.

    Keys match null-safely: a null key is a group of its own on both sides. This also keeps
    Spark from inferring not-null filters for one input only, which would stop the inputs from
    sharing the shuffles of a common source.
    """
    if keys:
        renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in keys],
                               *[c for c in right.columns if c not in keys])
        cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys]
        return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])
    one = F.lit(1).alias("_one")
    return left.select("*", one).join(F.broadcast(right.select("*", one)), "_one", how).drop("_one")


def with_row_index(df: DataFrame, name: str = "_idx") -> DataFrame:
    """Add a dense 0-based row index without moving rows to one partition.

    Each partition is counted, the (few) counts become offsets, and a row's index is its
    partition's offset plus its position there. ``df`` must be materialised (read from storage)
    so both passes see the same partitions.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).withColumns({
        "_pid": F.shiftright(F.col("_mid"), 33),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))})
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_pos"))
            .drop("_mid", "_pid", "_pos", "_offset"))
