"""Jobs for the core listening results: preparation, overview, time patterns, rankings,
discovery, streaks and profiles. One row set per listener unless the name says global."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import discovery as disc
from encore.operators import patterns as pat
from encore.operators import prepare as prep
from encore.operators import rankings as rk
from encore.operators import streaks as stk
from encore.plans import inputs

KEPT_CTE = "kept AS (SELECT * FROM plays WHERE ms_played > 30000 AND end_time IS NOT NULL)"


def drop_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays longer than thirty seconds, unchanged."""
    return prep.drop_skips(inputs.plays(spark, data_dir))


DROP_SKIPS_SQL = "SELECT * FROM plays WHERE ms_played > 30000"


def with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with its calendar columns."""
    return prep.with_calendar(inputs.plays(spark, data_dir))


WITH_CALENDAR_SQL = """
SELECT *, CAST(end_time AS DATE) AS date, CAST(year(end_time) AS INT) AS year,
       CAST(month(end_time) AS INT) AS month, monthname(end_time) AS month_name,
       CAST(day(end_time) AS INT) AS day, CAST(isodow(end_time) - 1 AS INT) AS weekday,
       dayname(end_time) AS weekday_name, CAST(hour(end_time) AS INT) AS hour
FROM plays"""


def with_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with minutes and hours listened."""
    return prep.with_durations(inputs.plays(spark, data_dir))


WITH_DURATIONS_SQL = """
SELECT *, ms_played / 60000.0 AS minutes_played, ms_played / 3600000.0 AS hours_played FROM plays"""


def with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept plays with a track label and a year-month key."""
    return prep.with_labels(inputs.kept(spark, data_dir))


WITH_LABELS_SQL = f"""
WITH {KEPT_CTE}
SELECT *, track_name || ' - ' || artist_name AS track_label, strftime(end_time, '%Y-%m') AS year_month
FROM kept"""


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per listener."""
    return pat.basic_stats(inputs.kept(spark, data_dir))


BASIC_STATS_SQL = f"""
WITH {KEPT_CTE},
g AS (SELECT listener_id, count(*) AS n, count(DISTINCT track_name) AS ut,
             count(DISTINCT artist_name) AS ua, sum(ms_played) AS ms,
             min(end_time) AS t0, max(end_time) AS t1
      FROM kept GROUP BY listener_id),
d AS (SELECT *, CAST(floor((epoch_us(t1) - epoch_us(t0)) / 86400000000.0) AS BIGINT) AS days FROM g)
SELECT listener_id, n AS total_songs_played, ut AS unique_tracks, ua AS unique_artists,
       ms / 3600000.0 AS total_listening_hours, days AS date_range_days,
       CASE WHEN days > 0 THEN (ms / 3600000.0) / days ELSE 0.0 END AS avg_daily_hours,
       CAST(t0 AS DATE) AS start_date, CAST(t1 AS DATE) AS end_date
FROM d"""


def listening_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per listener and hour of day that occurs."""
    return pat.listening_by_hour(inputs.kept(spark, data_dir))


LISTENING_BY_HOUR_SQL = f"""
WITH {KEPT_CTE}
SELECT listener_id, CAST(hour(end_time) AS INT) AS hour, sum(ms_played) / 60000.0 AS minutes_played
FROM kept GROUP BY 1, 2"""


def listening_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven weekday rows per listener, silent days null."""
    return pat.listening_by_weekday(inputs.kept(spark, data_dir))


WEEKDAYS_CTE = """wd(weekday, weekday_name) AS (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'),
  (3, 'Thursday'), (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday'))"""

LISTENING_BY_WEEKDAY_SQL = f"""
WITH {KEPT_CTE}, {WEEKDAYS_CTE},
s AS (SELECT listener_id, isodow(end_time) - 1 AS weekday, sum(ms_played) AS ms FROM kept GROUP BY 1, 2),
l AS (SELECT DISTINCT listener_id FROM kept)
SELECT l.listener_id, CAST(wd.weekday AS INT) AS weekday, wd.weekday_name, s.ms / 60000.0 AS minutes_played
FROM l CROSS JOIN wd LEFT JOIN s ON s.listener_id = l.listener_id AND s.weekday = wd.weekday"""


def listening_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per listener and calendar month."""
    return pat.listening_by_month(inputs.kept(spark, data_dir))


LISTENING_BY_MONTH_SQL = f"""
WITH {KEPT_CTE}
SELECT listener_id, CAST(year(end_time) AS INT) AS year, CAST(month(end_time) AS INT) AS month,
       monthname(min(end_time)) AS month_name, sum(ms_played) / 3600000.0 AS hours_played
FROM kept GROUP BY 1, 2, 3"""


def listening_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday x hour minutes, one column per hour."""
    return pat.listening_heatmap(inputs.kept(spark, data_dir))


LISTENING_HEATMAP_SQL = f"""
WITH {KEPT_CTE}
SELECT listener_id, CAST(isodow(end_time) - 1 AS INT) AS weekday, dayname(min(end_time)) AS weekday_name,
""" + ",\n".join(
    f"  coalesce(sum(CASE WHEN hour(end_time) = {h} THEN ms_played END), 0) / 60000.0 AS h{h:02d}"
    for h in range(24)) + "\nFROM kept GROUP BY 1, 2"


def listening_heatmap_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heatmap as long rows, zero cells kept."""
    return pat.listening_heatmap_long(listening_heatmap(spark, data_dir))


LISTENING_HEATMAP_LONG_SQL = f"""
WITH {KEPT_CTE},
c AS (SELECT listener_id, isodow(end_time) - 1 AS weekday, hour(end_time) AS hour, sum(ms_played) AS ms
      FROM kept GROUP BY 1, 2, 3),
w AS (SELECT DISTINCT listener_id, isodow(end_time) - 1 AS weekday, dayname(end_time) AS weekday_name FROM kept),
h AS (SELECT range AS hour FROM range(24))
SELECT w.listener_id, CAST(w.weekday AS INT) AS weekday, w.weekday_name, CAST(h.hour AS INT) AS hour,
       coalesce(c.ms, 0) / 60000.0 AS minutes_played
FROM w CROSS JOIN h LEFT JOIN c ON c.listener_id = w.listener_id AND c.weekday = w.weekday AND c.hour = h.hour"""


def _ranked_sql(select_from: str, group: str, measure: str, order: str, limit: int, cols: str,
                where: str = "", partition: str = "listener_id") -> str:
    part = f"PARTITION BY {partition} " if partition else ""
    keys = f"{partition}, " if partition else ""
    return f"""
WITH {KEPT_CTE},
a AS (SELECT {keys}{group}, {measure} FROM {select_from} {where} GROUP BY {keys}{group}),
r AS (SELECT *, CAST(row_number() OVER ({part}ORDER BY {order}) AS INT) AS rank FROM a)
SELECT {keys}rank, {cols} FROM r WHERE rank <= {limit}"""


def top_artists_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.top_artists_by_count(inputs.kept(spark, data_dir))


TOP_ARTISTS_BY_COUNT_SQL = _ranked_sql(
    "kept", "artist_name", "count(*) AS play_count", "play_count DESC, artist_name", 10,
    "artist_name, play_count", "WHERE artist_name IS NOT NULL")


def top_artists_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.top_artists_by_time(inputs.kept(spark, data_dir))


TOP_ARTISTS_BY_TIME_SQL = _ranked_sql(
    "kept", "artist_name", "sum(ms_played) AS ms", "ms DESC, artist_name", 10,
    "artist_name, ms / 3600000.0 AS hours_played", "WHERE artist_name IS NOT NULL")


def top_tracks_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.top_tracks_by_count(inputs.kept(spark, data_dir))


TOP_TRACKS_BY_COUNT_SQL = _ranked_sql(
    "kept", "track_name, artist_name", "count(*) AS play_count",
    "play_count DESC, track_name, artist_name", 10, "track_name, artist_name, play_count",
    "WHERE artist_name IS NOT NULL AND track_name IS NOT NULL")


def top_tracks_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.top_tracks_by_time(inputs.kept(spark, data_dir))


TOP_TRACKS_BY_TIME_SQL = _ranked_sql(
    "kept", "track_name, artist_name", "sum(ms_played) AS ms", "ms DESC, track_name, artist_name", 10,
    "track_name, artist_name, ms / 3600000.0 AS hours_played",
    "WHERE artist_name IS NOT NULL AND track_name IS NOT NULL")


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.peak_hours(inputs.kept(spark, data_dir))


PEAK_HOURS_SQL = _ranked_sql(
    "(SELECT *, CAST(hour(end_time) AS INT) AS hour FROM kept)", "hour", "sum(ms_played) AS ms",
    "ms DESC, hour", 5, "hour, ms / 60000.0 AS minutes_played")


def ranked_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.ranked_weekdays(listening_by_weekday(spark, data_dir))


RANKED_WEEKDAYS_SQL = f"""
WITH b AS ({LISTENING_BY_WEEKDAY_SQL})
SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id
         ORDER BY minutes_played DESC NULLS LAST, weekday) AS INT) AS rank,
       weekday, weekday_name, minutes_played
FROM b"""


def global_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.global_top_artists(inputs.kept(spark, data_dir))


GLOBAL_TOP_ARTISTS_SQL = _ranked_sql(
    "kept", "artist_name", "count(*) AS play_count, count(DISTINCT listener_id) AS listeners",
    "play_count DESC, artist_name", 10, "artist_name, play_count, listeners",
    "WHERE artist_name IS NOT NULL", partition="")


def global_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.global_top_tracks(inputs.kept(spark, data_dir))


GLOBAL_TOP_TRACKS_SQL = _ranked_sql(
    "kept", "track_name, artist_name", "sum(ms_played) AS ms, count(*) AS play_count",
    "ms DESC, track_name, artist_name", 10,
    "track_name, artist_name, ms / 3600000.0 AS hours_played, play_count",
    "WHERE artist_name IS NOT NULL AND track_name IS NOT NULL", partition="")


def flag_first_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return disc.flag_first_listens(inputs.kept(spark, data_dir))


FLAG_FIRST_LISTENS_SQL = f"""
WITH {KEPT_CTE},
f AS (SELECT listener_id, artist_name, min(end_time) AS t0 FROM kept
      WHERE artist_name IS NOT NULL GROUP BY 1, 2)
SELECT k.*, coalesce(k.end_time = f.t0, false) AS is_first_listen
FROM kept k LEFT JOIN f ON f.listener_id = k.listener_id AND f.artist_name = k.artist_name"""


def monthly_unique_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return disc.monthly_unique_artists(inputs.kept(spark, data_dir))


MONTHLY_UNIQUE_ARTISTS_SQL = f"""
WITH {KEPT_CTE}
SELECT listener_id, CAST(year(end_time) AS INT) AS year, CAST(month(end_time) AS INT) AS month,
       count(DISTINCT artist_name) AS unique_artists
FROM kept GROUP BY 1, 2, 3"""


def approx_monthly_unique_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return disc.approx_monthly_unique_artists(inputs.kept(spark, data_dir))


def artist_discovery_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return disc.monthly_discovery_ratio(inputs.kept(spark, data_dir))


ARTIST_DISCOVERY_RATIO_SQL = f"""
WITH fl AS ({FLAG_FIRST_LISTENS_SQL})
SELECT listener_id, CAST(year(end_time) AS INT) AS year, CAST(month(end_time) AS INT) AS month,
       count(*) FILTER (WHERE is_first_listen) / count(*) AS discovery_ratio
FROM fl GROUP BY 1, 2, 3"""


def activity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stk.activity_coverage(inputs.kept(spark, data_dir))


ACTIVITY_COVERAGE_SQL = f"""
WITH {KEPT_CTE},
g AS (SELECT listener_id, count(DISTINCT CAST(end_time AS DATE)) AS days,
             CAST(date_diff('day', min(CAST(end_time AS DATE)), max(CAST(end_time AS DATE))) + 1 AS BIGINT) AS span
      FROM kept GROUP BY 1)
SELECT listener_id, days AS days_with_activity, span AS total_days_range, days / span AS activity_ratio FROM g"""


def longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return stk.longest_streak(inputs.kept(spark, data_dir))


LONGEST_STREAK_SQL = f"""
WITH {KEPT_CTE},
d AS (SELECT DISTINCT listener_id, CAST(end_time AS DATE) AS date FROM kept),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY listener_id ORDER BY date) AS INT) AS run FROM d),
g AS (SELECT listener_id, run, count(*) AS len, min(date) AS s, max(date) AS e FROM r GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY len DESC, s) AS rn FROM g)
SELECT listener_id, CAST(len AS INT) AS longest_streak, s AS longest_streak_start, e AS longest_streak_end
FROM b WHERE rn = 1"""

