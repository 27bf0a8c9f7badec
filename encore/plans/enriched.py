"""Jobs over plays enriched from the catalogue: genres, audio features, moods and contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import audio as au
from encore.operators import contexts as cx
from encore.operators import discovery as disc
from encore.operators import enrich as en
from encore.operators import profiles as pf
from encore.operators import rankings as rk
from encore.plans import inputs
from encore.plans.listening import KEPT_CTE, _ranked_sql
from encore.tables import read_table

PLAY_COLS = "k.listener_id, k.end_time, k.artist_name, k.track_name, k.ms_played, k.track_id"

# One record per dimension key, the least by value (nulls first), as the Spark side chooses.
# Aggregates rather than windows pick it, so no filter of a later step is applied before the choice.
DIMS_CTE = """
t1 AS (SELECT track_id, first(artist_ids ORDER BY artist_ids NULLS FIRST) AS artist_ids
       FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id),
a1 AS (SELECT artist_id, first(genres ORDER BY genres NULLS FIRST) AS genres
       FROM artists WHERE artist_id IS NOT NULL GROUP BY artist_id),
tg AS (SELECT t1.track_id, a1.genres, a1.artist_id IS NOT NULL AS artist_found
       FROM t1 LEFT JOIN a1 ON a1.artist_id = t1.artist_ids[1]),
af AS (SELECT track_id, r.* FROM (SELECT track_id, first(struct_pack(danceability, energy, key, loudness, mode,
         speechiness, acousticness, instrumentalness, liveness, valence, tempo) ORDER BY
         danceability NULLS FIRST, energy NULLS FIRST, key NULLS FIRST, loudness NULLS FIRST,
         mode NULLS FIRST, speechiness NULLS FIRST, acousticness NULLS FIRST,
         instrumentalness NULLS FIRST, liveness NULLS FIRST, valence NULLS FIRST, tempo NULLS FIRST) AS r
       FROM audio_features WHERE track_id IS NOT NULL GROUP BY track_id))"""


def _nn(c: str) -> str:
    return f"CASE WHEN isnan(af.{c}) THEN NULL ELSE af.{c} END AS {c}"


AUDIO_SELECT = ", ".join([
    _nn("danceability"), _nn("energy"), "af.key", _nn("loudness"), "af.mode", _nn("speechiness"),
    _nn("acousticness"), _nn("instrumentalness"), _nn("liveness"), _nn("valence"), _nn("tempo")])

GENRES_CTE = f"""{KEPT_CTE}, {DIMS_CTE},
eg AS (SELECT {PLAY_COLS}, coalesce(tg.genres, CAST([] AS VARCHAR[])) AS genres
       FROM kept k LEFT JOIN tg ON tg.track_id = k.track_id),
ex AS (SELECT * FROM (SELECT listener_id, end_time, artist_name, track_name, ms_played, track_id,
         unnest(genres) AS genre FROM eg) WHERE genre IS NOT NULL AND genre <> '')"""

AUDIO_CTE = f"""{KEPT_CTE}, {DIMS_CTE},
ea AS (SELECT {PLAY_COLS}, {AUDIO_SELECT} FROM kept k LEFT JOIN af ON af.track_id = k.track_id)"""

CONTEXT_CASE = """CASE
  WHEN (hour(end_time) BETWEEN 5 AND 9 OR hour(end_time) BETWEEN 17 AND 20) AND energy > 0.7 AND tempo > 120
    THEN 'workout'
  WHEN isodow(end_time) - 1 <= 4 AND (hour(end_time) BETWEEN 7 AND 9 OR hour(end_time) BETWEEN 16 AND 19)
    THEN 'commute'
  WHEN isodow(end_time) - 1 <= 4 AND hour(end_time) BETWEEN 9 AND 17 AND energy < 0.7 THEN 'work'
  WHEN isodow(end_time) - 1 >= 5 AND hour(end_time) BETWEEN 20 AND 23 AND energy > 0.7 THEN 'party'
  WHEN hour(end_time) BETWEEN 20 AND 23 AND energy < 0.5 THEN 'relaxation'
  ELSE 'other' END"""

TIME_CONTEXT_CASE = """CASE
  WHEN isodow(end_time) - 1 <= 4 AND (hour(end_time) BETWEEN 7 AND 9 OR hour(end_time) BETWEEN 16 AND 19)
    THEN 'commute'
  WHEN isodow(end_time) - 1 <= 4 AND hour(end_time) BETWEEN 9 AND 17 THEN 'work'
  WHEN isodow(end_time) - 1 >= 5 AND hour(end_time) BETWEEN 20 AND 23 THEN 'party'
  WHEN hour(end_time) BETWEEN 20 AND 23 THEN 'relaxation'
  ELSE 'other' END"""

MOOD_CASE = """CASE WHEN energy IS NULL OR valence IS NULL THEN NULL
  WHEN energy > 0.5 AND valence > 0.5 THEN 'Happy' WHEN energy > 0.5 THEN 'Angry'
  WHEN valence > 0.5 THEN 'Relaxed' ELSE 'Sad' END"""

CONTEXT_CTE = f"""{AUDIO_CTE},
cx AS (SELECT *, {CONTEXT_CASE} AS context FROM ea)"""

MOOD_CTE = f"""{AUDIO_CTE},
md AS (SELECT *, {MOOD_CASE} AS mood FROM ea)"""


def enrich_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept plays with their first artist's genres."""
    return inputs.with_genres(spark, data_dir)


ENRICH_GENRES_SQL = f"WITH {GENRES_CTE} SELECT * FROM eg"


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.genre_rows(spark, data_dir)


EXPLODE_GENRES_SQL = f"WITH {GENRES_CTE} SELECT * FROM ex"


def flag_first_genre_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return disc.flag_first_listens(inputs.genre_rows(spark, data_dir), "genre")


FLAG_FIRST_GENRE_LISTENS_SQL = f"""
WITH {GENRES_CTE},
f AS (SELECT listener_id, genre, min(end_time) AS t0 FROM ex GROUP BY 1, 2)
SELECT ex.*, ex.end_time = f.t0 AS is_first_listen
FROM ex JOIN f ON f.listener_id = ex.listener_id AND f.genre = ex.genre"""


def genre_discovery_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return disc.monthly_discovery_ratio(inputs.genre_rows(spark, data_dir), "genre")


GENRE_DISCOVERY_RATIO_SQL = f"""
WITH fl AS ({FLAG_FIRST_GENRE_LISTENS_SQL})
SELECT listener_id, CAST(year(end_time) AS INT) AS year, CAST(month(end_time) AS INT) AS month,
       count(*) FILTER (WHERE is_first_listen) / count(*) AS discovery_ratio
FROM fl GROUP BY 1, 2, 3"""


def monthly_unique_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return disc.monthly_unique_genres(inputs.genre_rows(spark, data_dir))


MONTHLY_UNIQUE_GENRES_SQL = f"""
WITH {GENRES_CTE}
SELECT listener_id, CAST(year(end_time) AS INT) AS year, CAST(month(end_time) AS INT) AS month,
       count(DISTINCT genre) AS unique_genres
FROM ex GROUP BY 1, 2, 3"""


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return disc.genre_vocabulary(inputs.with_genres(spark, data_dir))


GENRE_VOCABULARY_SQL = f"""
WITH {GENRES_CTE},
g AS (SELECT DISTINCT listener_id, genre FROM (SELECT listener_id, unnest(genres) AS genre FROM eg)
      WHERE genre IS NOT NULL)
SELECT listener_id, genre, count(*) OVER (PARTITION BY listener_id) AS unique_genres_count FROM g"""


def top_genres_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.top_genres_by_count(inputs.genre_rows(spark, data_dir))


TOP_GENRES_BY_COUNT_SQL = _ranked_sql(
    "ex", "genre", "count(*) AS play_count", "play_count DESC, genre", 10,
    "genre, play_count").replace(f"WITH {KEPT_CTE},", f"WITH {GENRES_CTE},")


def top_genres_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.top_genres_by_time(inputs.genre_rows(spark, data_dir))


TOP_GENRES_BY_TIME_SQL = _ranked_sql(
    "ex", "genre", "sum(ms_played) AS ms", "ms DESC, genre", 10,
    "genre, ms / 3600000.0 AS hours_played").replace(f"WITH {KEPT_CTE},", f"WITH {GENRES_CTE},")


def global_top_genres_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.global_top_genres_by_time(inputs.genre_rows(spark, data_dir))


GLOBAL_TOP_GENRES_BY_TIME_SQL = _ranked_sql(
    "ex", "genre", "sum(ms_played) AS ms", "ms DESC, genre", 10,
    "genre, ms / 3600000.0 AS hours_played", partition="").replace(
    f"WITH {KEPT_CTE},", f"WITH {GENRES_CTE},")


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.enrichment_coverage(inputs.kept(spark, data_dir), read_table(spark, data_dir, "tracks"),
                                  read_table(spark, data_dir, "artists"),
                                  read_table(spark, data_dir, "audio_features"))


ENRICHMENT_COVERAGE_SQL = f"""
WITH {KEPT_CTE}, {DIMS_CTE},
p AS (SELECT DISTINCT listener_id, track_id FROM kept)
SELECT p.listener_id, count(p.track_id) AS distinct_tracks,
       count(*) FILTER (WHERE coalesce(tg.artist_found, false)) AS tracks_with_genres,
       count(*) FILTER (WHERE af.track_id IS NOT NULL) AS tracks_with_features
FROM p LEFT JOIN tg ON tg.track_id = p.track_id LEFT JOIN af ON af.track_id = p.track_id
GROUP BY 1"""


def enrich_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.with_audio(spark, data_dir)


ENRICH_AUDIO_FEATURES_SQL = f"WITH {AUDIO_CTE} SELECT * FROM ea"


def classify_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept plays with energy, valence and mood."""
    moods = au.classify_moods(inputs.with_audio(spark, data_dir))
    return moods.select("listener_id", "end_time", "artist_name", "track_name", "ms_played", "track_id",
                        "energy", "valence", "mood")


CLASSIFY_MOODS_SQL = f"""
WITH {MOOD_CTE}
SELECT listener_id, end_time, artist_name, track_name, ms_played, track_id, energy, valence, mood FROM md"""


def average_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.average_audio_features(inputs.with_audio(spark, data_dir))


AVERAGE_AUDIO_FEATURES_SQL = f"""
WITH {AUDIO_CTE},
u AS (UNPIVOT ea ON danceability, energy, loudness, speechiness, acousticness, instrumentalness,
      liveness, valence, tempo INTO NAME feature VALUE v),
l AS (SELECT DISTINCT listener_id FROM ea),
f(feature) AS (VALUES ('danceability'), ('energy'), ('loudness'), ('speechiness'), ('acousticness'),
  ('instrumentalness'), ('liveness'), ('valence'), ('tempo')),
w AS (SELECT listener_id, feature, sum(v * ms_played) / sum(ms_played) AS weighted_avg
      FROM u WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT l.listener_id, f.feature, w.weighted_avg
FROM l CROSS JOIN f LEFT JOIN w ON w.listener_id = l.listener_id AND w.feature = f.feature"""


def audio_feature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.audio_feature_trend(inputs.with_audio(spark, data_dir), "energy")


AUDIO_FEATURE_TREND_SQL = f"""
WITH {AUDIO_CTE}
SELECT listener_id, CAST(year(end_time) AS INT) AS year, CAST(month(end_time) AS INT) AS month,
       sum(energy * ms_played) / sum(ms_played) AS weighted_avg
FROM ea WHERE energy IS NOT NULL GROUP BY 1, 2, 3"""


def _moods(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.classify_moods(inputs.with_audio(spark, data_dir))


def mood_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.mood_distribution(_moods(spark, data_dir))


MOOD_DISTRIBUTION_SQL = f"""
WITH {MOOD_CTE}
SELECT listener_id, mood, count(*) AS play_count, sum(ms_played) / 3600000.0 AS hours_played
FROM md WHERE mood IS NOT NULL GROUP BY 1, 2"""


def mood_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.mood_by_hour(_moods(spark, data_dir))


def _mood_cols() -> str:
    return ", ".join(f"coalesce(sum(CASE WHEN mood = '{m}' THEN ms_played END), 0) / 60000.0 AS \"{m}\""
                     for m in au.MOODS)


MOOD_BY_HOUR_SQL = f"""
WITH {MOOD_CTE}
SELECT listener_id, CAST(hour(end_time) AS INT) AS hour, {_mood_cols()}
FROM md WHERE mood IS NOT NULL GROUP BY 1, 2"""


def mood_by_hour_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per listener, hour and mood as long rows; every mood of an hour that occurs."""
    return au.mood_by_hour_long(mood_by_hour(spark, data_dir))


MOOD_BY_HOUR_LONG_SQL = f"""
WITH {MOOD_CTE},
h AS (SELECT DISTINCT listener_id, CAST(hour(end_time) AS INT) AS hour FROM md WHERE mood IS NOT NULL),
m AS (SELECT unnest({au.MOODS!r}) AS mood),
c AS (SELECT listener_id, CAST(hour(end_time) AS INT) AS hour, mood, sum(ms_played) AS ms
      FROM md WHERE mood IS NOT NULL GROUP BY 1, 2, 3)
SELECT h.listener_id, h.hour, m.mood, coalesce(c.ms, 0) / 60000.0 AS minutes_played
FROM h CROSS JOIN m LEFT JOIN c ON c.listener_id = h.listener_id AND c.hour = h.hour AND c.mood = m.mood"""


def mood_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.mood_by_weekday(_moods(spark, data_dir))


MOOD_BY_WEEKDAY_SQL = f"""
WITH {MOOD_CTE}
SELECT listener_id, CAST(isodow(end_time) - 1 AS INT) AS weekday, dayname(min(end_time)) AS weekday_name,
       {_mood_cols()}
FROM md WHERE mood IS NOT NULL GROUP BY 1, 2"""


def categorize_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept plays with hour, weekday, energy, tempo and context."""
    labelled = inputs.with_contexts(spark, data_dir)
    return labelled.select("listener_id", "end_time", "artist_name", "track_name", "ms_played", "track_id",
                           "hour", "weekday", "energy", "tempo", "context")


CATEGORIZE_CONTEXTS_SQL = f"""
WITH {CONTEXT_CTE}
SELECT listener_id, end_time, artist_name, track_name, ms_played, track_id,
       CAST(hour(end_time) AS INT) AS hour, CAST(isodow(end_time) - 1 AS INT) AS weekday, energy, tempo, context
FROM cx"""


def categorize_contexts_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return cx.categorize_contexts_by_time(inputs.kept(spark, data_dir))


CATEGORIZE_CONTEXTS_BY_TIME_SQL = f"""
WITH {KEPT_CTE}
SELECT *, CAST(hour(end_time) AS INT) AS hour, CAST(isodow(end_time) - 1 AS INT) AS weekday,
       {TIME_CONTEXT_CASE} AS context
FROM kept"""


def context_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cx.context_distribution(inputs.with_contexts(spark, data_dir))


CONTEXT_DISTRIBUTION_SQL = f"""
WITH {CONTEXT_CTE},
c AS (SELECT listener_id, context, count(*) AS n FROM cx GROUP BY 1, 2)
SELECT listener_id, context, n / sum(n) OVER (PARTITION BY listener_id) AS proportion,
       100.0 * n / sum(n) OVER (PARTITION BY listener_id) AS percentage
FROM c"""


def context_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cx.context_minutes(inputs.with_contexts(spark, data_dir))


CONTEXT_MINUTES_SQL = f"""
WITH {CONTEXT_CTE}
SELECT listener_id, context, sum(ms_played) / 60000.0 AS minutes_played FROM cx GROUP BY 1, 2"""


def _context_cols() -> str:
    return ", ".join(f"count(*) FILTER (WHERE context = '{c}') AS {c}" for c in cx.CONTEXTS)


def context_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return cx.context_by_hour(inputs.with_contexts(spark, data_dir))


CONTEXT_BY_HOUR_SQL = f"""
WITH {CONTEXT_CTE}
SELECT listener_id, CAST(hour(end_time) AS INT) AS hour, {_context_cols()} FROM cx GROUP BY 1, 2"""


def context_by_hour_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts per listener, hour and context as long rows; every context of an hour that occurs."""
    return cx.context_by_hour_long(context_by_hour(spark, data_dir))


CONTEXT_BY_HOUR_LONG_SQL = f"""
WITH {CONTEXT_CTE},
h AS (SELECT DISTINCT listener_id, CAST(hour(end_time) AS INT) AS hour FROM cx),
l AS (SELECT unnest({cx.CONTEXTS!r}) AS context),
c AS (SELECT listener_id, CAST(hour(end_time) AS INT) AS hour, context, count(*) AS n FROM cx GROUP BY 1, 2, 3)
SELECT h.listener_id, h.hour, l.context, coalesce(c.n, 0) AS plays
FROM h CROSS JOIN l LEFT JOIN c ON c.listener_id = h.listener_id AND c.hour = h.hour AND c.context = l.context"""


def context_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return cx.context_by_weekday(inputs.with_contexts(spark, data_dir))


CONTEXT_BY_WEEKDAY_SQL = f"""
WITH {CONTEXT_CTE}
SELECT listener_id, CAST(isodow(end_time) - 1 AS INT) AS weekday, dayname(min(end_time)) AS weekday_name,
       {_context_cols()}
FROM cx GROUP BY 1, 2"""


def suggest_for_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's five most played songs in the workout context."""
    return cx.suggest_for_context(inputs.with_contexts(spark, data_dir), "workout", 5)


SUGGEST_FOR_CONTEXT_SQL = _ranked_sql(
    "cx", "track_name, artist_name", "count(*) AS play_count", "play_count DESC, track_name, artist_name", 5,
    "track_name, artist_name, play_count",
    "WHERE context = 'workout' AND track_name IS NOT NULL AND artist_name IS NOT NULL").replace(
    f"WITH {KEPT_CTE},", f"WITH {CONTEXT_CTE},")


def monthly_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.monthly_listening_profile(inputs.kept(spark, data_dir), inputs.genre_rows(spark, data_dir))


MONTHLY_LISTENING_PROFILE_SQL = f"""
WITH {GENRES_CTE},
f AS (SELECT listener_id, artist_name, min(end_time) AS t0 FROM kept WHERE artist_name IS NOT NULL GROUP BY 1, 2),
fl AS (SELECT k.*, coalesce(k.end_time = f.t0, false) AS first FROM kept k
       LEFT JOIN f ON f.listener_id = k.listener_id AND f.artist_name = k.artist_name),
b AS (SELECT listener_id, year(end_time) AS year, month(end_time) AS month, count(*) AS plays,
             sum(ms_played) / 3600000.0 AS hours_played, count(DISTINCT artist_name) AS unique_artists,
             count(*) FILTER (WHERE first) / count(*) AS discovery_ratio FROM fl GROUP BY 1, 2, 3),
g AS (SELECT listener_id, year(end_time) AS year, month(end_time) AS month, count(DISTINCT genre) AS ug
      FROM ex GROUP BY 1, 2, 3)
SELECT b.listener_id, CAST(b.year AS INT) AS year, CAST(b.month AS INT) AS month, plays, hours_played,
       unique_artists, coalesce(g.ug, 0) AS unique_genres, discovery_ratio
FROM b LEFT JOIN g ON g.listener_id = b.listener_id AND g.year = b.year AND g.month = b.month"""


ENRICHED_PLAYS_SQL = f"""
WITH {KEPT_CTE}, {DIMS_CTE},
e AS (SELECT {PLAY_COLS}, coalesce(tg.genres, CAST([] AS VARCHAR[])) AS genres, {AUDIO_SELECT}
      FROM kept k LEFT JOIN tg ON tg.track_id = k.track_id LEFT JOIN af ON af.track_id = k.track_id)
SELECT *, {MOOD_CASE} AS mood, {CONTEXT_CASE} AS context FROM e"""


def enriched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept plays with genres, audio features, mood and context, computed without saving."""
    return inputs.fully_enriched(spark, data_dir)
