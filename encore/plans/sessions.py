"""Jobs for listening sessions: per-play session labels, the per-session table and the
statistics, histograms and content measures read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import sessions as ses
from encore.operators.overlap import overlapping_listening as overlap
from encore.plans import inputs
from encore.operators import profiles
from encore.plans.listening import KEPT_CTE, LONGEST_STREAK_SQL, TOP_ARTISTS_BY_TIME_SQL, WEEKDAYS_CTE

ORDER = "end_time, artist_name NULLS FIRST, track_name NULLS FIRST, ms_played NULLS FIRST, track_id NULLS FIRST"


def detect_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept plays with gap, new-session flag and session id."""
    return ses.detect_sessions(inputs.kept(spark, data_dir))


DETECT_SESSIONS_SQL = f"""
WITH {KEPT_CTE},
o AS (SELECT *, lag(end_time) OVER (PARTITION BY listener_id ORDER BY {ORDER}) AS prev FROM kept),
g AS (SELECT *, (epoch_us(end_time) - epoch_us(prev)) / 60000000.0 AS gap_minutes,
             prev IS NULL OR epoch_us(end_time) - epoch_us(prev) > 1800000000 AS new_session FROM o),
s AS (SELECT *, sum(CAST(new_session AS BIGINT)) OVER (PARTITION BY listener_id ORDER BY {ORDER}
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS session_id FROM g)
SELECT listener_id, end_time, artist_name, track_name, ms_played, track_id, gap_minutes, new_session,
       CAST(session_id AS BIGINT) AS session_id
FROM s"""


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per listener and session, computed without saving."""
    return ses.session_table(inputs.kept(spark, data_dir))


SESSION_TABLE_SQL = f"""
WITH ds AS ({DETECT_SESSIONS_SQL}),
f AS (SELECT *, row_number() OVER (PARTITION BY listener_id, session_id ORDER BY {ORDER}) AS rn FROM ds),
a AS (SELECT listener_id, session_id, min(end_time) AS first_end, max(end_time) AS session_end,
             count(*) AS tracks, count(DISTINCT artist_name) AS artists,
             max(CASE WHEN rn = 1 THEN ms_played END) AS first_ms
      FROM f GROUP BY 1, 2),
b AS (SELECT *, make_timestamp(epoch_us(first_end) - first_ms * 1000) AS session_start FROM a)
SELECT listener_id, session_id, session_start, session_end,
       (epoch_us(session_end) - epoch_us(session_start)) / 60000000.0 AS length_minutes, tracks, artists
FROM b"""


def session_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.session_statistics(session_table(spark, data_dir))


SESSION_STATISTICS_SQL = f"""
WITH st AS ({SESSION_TABLE_SQL})
SELECT listener_id, count(*) AS total_sessions, avg(length_minutes) AS avg_session_length,
       median(length_minutes) AS median_session_length, avg(tracks) AS avg_tracks_per_session,
       avg(artists) AS avg_artists_per_session, max(length_minutes) AS longest_session_minutes,
       min(length_minutes) AS shortest_session_minutes
FROM st GROUP BY 1"""


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.approx_session_length_quantiles(session_table(spark, data_dir))


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.session_length_histogram(session_table(spark, data_dir))


SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH st AS ({SESSION_TABLE_SQL}),
bins(bin_index, bin, lo, hi) AS (VALUES (0, '0-15min', 0, 15), (1, '15-30min', 15, 30),
  (2, '30-60min', 30, 60), (3, '60-120min', 60, 120), (4, '120-240min', 120, 240),
  (5, '240min+', 240, NULL)),
l AS (SELECT DISTINCT listener_id FROM st)
SELECT l.listener_id, CAST(bins.bin_index AS INT) AS bin_index, bins.bin,
       (SELECT count(*) FROM st WHERE st.listener_id = l.listener_id AND st.length_minutes >= bins.lo
          AND (bins.hi IS NULL OR st.length_minutes < bins.hi)) AS sessions
FROM l CROSS JOIN bins"""


def session_starts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.session_starts_by_hour(session_table(spark, data_dir))


SESSION_STARTS_BY_HOUR_SQL = f"""
WITH st AS ({SESSION_TABLE_SQL}),
h AS (SELECT range AS hour FROM range(24)),
c AS (SELECT listener_id, hour(session_start) AS hour, count(*) AS n FROM st GROUP BY 1, 2),
l AS (SELECT DISTINCT listener_id FROM st)
SELECT l.listener_id, CAST(h.hour AS INT) AS hour, coalesce(c.n, 0) AS sessions
FROM l CROSS JOIN h LEFT JOIN c ON c.listener_id = l.listener_id AND c.hour = h.hour"""


def session_starts_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.session_starts_by_weekday(session_table(spark, data_dir))


SESSION_STARTS_BY_WEEKDAY_SQL = f"""
WITH st AS ({SESSION_TABLE_SQL}), {WEEKDAYS_CTE},
c AS (SELECT listener_id, isodow(session_start) - 1 AS weekday, count(*) AS n FROM st GROUP BY 1, 2),
l AS (SELECT DISTINCT listener_id FROM st)
SELECT l.listener_id, CAST(wd.weekday AS INT) AS weekday, wd.weekday_name, coalesce(c.n, 0) AS sessions
FROM l CROSS JOIN wd LEFT JOIN c ON c.listener_id = l.listener_id AND c.weekday = wd.weekday"""


def session_starts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.session_starts_by_month(session_table(spark, data_dir))


SESSION_STARTS_BY_MONTH_SQL = f"""
WITH st AS ({SESSION_TABLE_SQL}),
m AS (SELECT range AS month, monthname(make_date(2000, CAST(range AS INT), 1)) AS month_name
      FROM range(1, 13)),
c AS (SELECT listener_id, month(session_start) AS month, count(*) AS n FROM st GROUP BY 1, 2),
l AS (SELECT DISTINCT listener_id FROM st)
SELECT l.listener_id, CAST(m.month AS INT) AS month, m.month_name, coalesce(c.n, 0) AS sessions
FROM l CROSS JOIN m LEFT JOIN c ON c.listener_id = l.listener_id AND c.month = m.month"""


def artist_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.artist_continuity(inputs.kept(spark, data_dir))


ARTIST_CONTINUITY_SQL = f"""
WITH ds AS ({DETECT_SESSIONS_SQL}),
p AS (SELECT *, lag(artist_name) OVER (PARTITION BY listener_id, session_id ORDER BY {ORDER}) AS prev_artist
      FROM ds),
s AS (SELECT listener_id, session_id, count(*) AS n,
             count(*) FILTER (WHERE prev_artist = artist_name) AS same FROM p GROUP BY 1, 2)
SELECT listener_id, coalesce(avg(CASE WHEN n > 1 THEN same / (n - 1) END), 0.0) AS avg_artist_continuity
FROM s GROUP BY 1"""


def session_artist_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.session_artist_variety(session_table(spark, data_dir))


SESSION_ARTIST_VARIETY_SQL = f"""
WITH st AS ({SESSION_TABLE_SQL})
SELECT listener_id, coalesce(avg(CASE WHEN tracks > 1 THEN artists / tracks END), 0.0)
       AS avg_unique_artists_ratio
FROM st GROUP BY 1"""


def session_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return ses.session_types(session_table(spark, data_dir))


SESSION_TYPES_SQL = f"""
WITH st AS ({SESSION_TABLE_SQL})
SELECT listener_id,
       CASE WHEN tracks > 1 AND artists = 1 THEN 'single_artist'
            WHEN tracks > 3 AND artists <= 2 THEN 'album_listening'
            WHEN tracks > 1 AND artists / tracks > 0.8 THEN 'variety'
            ELSE 'mixed' END AS session_type,
       count(*) AS sessions
FROM st GROUP BY 1, 2"""


def listener_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, activity, streak, sessions and favourite artist per listener."""
    kept = inputs.kept(spark, data_dir)
    return profiles.listener_overview(kept, ses.session_table(kept))


LISTENER_OVERVIEW_SQL = f"""
WITH {KEPT_CTE},
t AS (SELECT listener_id, count(*) AS total_songs_played, sum(ms_played) / 3600000.0 AS total_listening_hours,
             count(DISTINCT CAST(end_time AS DATE)) AS days_with_activity FROM kept GROUP BY 1),
ls AS ({LONGEST_STREAK_SQL}),
st AS ({SESSION_TABLE_SQL}),
ss AS (SELECT listener_id, count(*) AS total_sessions, avg(length_minutes) AS avg_session_length FROM st GROUP BY 1),
ta AS ({TOP_ARTISTS_BY_TIME_SQL})
SELECT t.listener_id, t.total_songs_played, t.total_listening_hours, t.days_with_activity, ls.longest_streak,
       ss.total_sessions, ss.avg_session_length, ta.artist_name AS top_artist
FROM t LEFT JOIN ls ON ls.listener_id = t.listener_id LEFT JOIN ss ON ss.listener_id = t.listener_id
LEFT JOIN ta ON ta.listener_id = t.listener_id AND ta.rank = 1"""


def next_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, the ten others that listeners most often play right after it."""
    return ses.next_artists(ses.artist_changes(inputs.kept(spark, data_dir)))


NEXT_ARTISTS_SQL = f"""
WITH ds AS ({DETECT_SESSIONS_SQL}),
o AS (SELECT artist_name, lead(artist_name) OVER (PARTITION BY listener_id, session_id ORDER BY {ORDER}) AS next_artist FROM ds),
c AS (SELECT artist_name, next_artist, count(*) AS times FROM o WHERE artist_name <> next_artist GROUP BY 1, 2),
r AS (SELECT artist_name, CAST(row_number() OVER (PARTITION BY artist_name ORDER BY times DESC, next_artist) AS INT) AS rank,
             next_artist, times, times / sum(times) OVER (PARTITION BY artist_name) AS share FROM c)
SELECT * FROM r WHERE rank <= 10"""


def overlapping_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's listened hours beside the clock time they cover."""
    return overlap(inputs.kept(spark, data_dir))


OVERLAPPING_LISTENING_SQL = f"""
WITH {KEPT_CTE},
e AS (SELECT listener_id, epoch_us(end_time) - ms_played * 1000 AS moment, 1 AS change, 0 AS ms FROM kept
      UNION ALL SELECT listener_id, epoch_us(end_time), -1, ms_played FROM kept),
m AS (SELECT listener_id, moment, sum(change) AS change, sum(ms) AS ms FROM e GROUP BY 1, 2),
r AS (SELECT *, sum(change) OVER w AS running, lead(moment) OVER w - moment AS lasts FROM m
      WINDOW w AS (PARTITION BY listener_id ORDER BY moment))
SELECT listener_id, sum(ms) / 3600000.0 AS hours_played, sum(lasts) FILTER (running > 0) / 3600000000.0 AS hours_covered,
       CAST(max(running) AS BIGINT) AS most_at_once
FROM r GROUP BY 1"""
