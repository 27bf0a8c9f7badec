"""Jobs over the song catalogue and lyrics: distinct songs, per-song totals, track-id
resolution, lyrics tokens and word frequencies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from encore.operators import catalog as cat
from encore.operators import fetch_list as fl
from encore.operators import lyrics as ly
from encore.operators.spellings import unify_spellings
from encore.plans import inputs
from encore.plans.builds import write_partitioned_plays
from encore.plans.listening import KEPT_CTE
from encore.session import work_dir
from encore.tables import read_table


def unique_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's distinct songs, skips included."""
    return cat.unique_songs(inputs.plays(spark, data_dir))


UNIQUE_SONGS_SQL = "SELECT DISTINCT listener_id, artist_name, track_name FROM plays"


def song_play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.song_play_stats(inputs.plays(spark, data_dir))


SONG_PLAY_STATS_SQL = """
SELECT listener_id, artist_name, track_name, count(*) AS play_count,
       CAST(sum(coalesce(ms_played, 0)) AS BIGINT) AS total_ms_played
FROM plays GROUP BY 1, 2, 3"""


def play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.play_totals(cat.song_play_stats(inputs.plays(spark, data_dir)))


PLAY_TOTALS_SQL = """
SELECT listener_id, count(DISTINCT (artist_name, track_name)) AS total_unique_songs, count(*) AS total_plays
FROM plays GROUP BY 1"""


def resolve_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.resolve_track_ids(cat.named_songs(inputs.plays(spark, data_dir)),
                                 read_table(spark, data_dir, "tracks"))


RESOLVE_TRACK_IDS_SQL = """
WITH s AS (SELECT DISTINCT artist_name, track_name FROM plays
           WHERE artist_name IS NOT NULL AND track_name IS NOT NULL),
t AS (SELECT lower(trim(track_name, ' ')) AS tk, lower(trim(artist_name, ' ')) AS ak, min(track_id) AS track_id
      FROM tracks WHERE track_id IS NOT NULL GROUP BY 1, 2)
SELECT s.artist_name, s.track_name, t.track_id
FROM s LEFT JOIN t ON t.tk = lower(trim(s.track_name, ' ')) AND t.ak = lower(trim(s.artist_name, ' '))"""


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ly.lyrics_text(read_table(spark, data_dir, "lyrics"))


def tokenize_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each saved lyrics entry."""
    return ly.tokenize_lyrics(_entries(spark, data_dir))


DUCKDB_TOKENS = (r"list_filter(regexp_split_to_array(regexp_replace(lower(lyrics_info.lyrics), "
                 r"'[^\p{L}\p{N}_\s\p{Z}\x0b\x1c-\x1f\x85]', '', 'g'), "
                 r"'[\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda x: x <> '')")

TOKENIZE_LYRICS_SQL = f"""
SELECT artist_name, track_name, {DUCKDB_TOKENS} AS words
FROM lyrics WHERE lyrics_info.lyrics IS NOT NULL"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ly.word_frequencies(tokenize_lyrics(spark, data_dir))


WORD_FREQUENCIES_SQL = f"""
WITH t AS ({TOKENIZE_LYRICS_SQL}), w AS (SELECT unnest(words) AS word FROM t)
SELECT word, count(*) AS word_count FROM w GROUP BY 1"""


def lyrics_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent words of all saved lyrics."""
    return ly.top_words(word_frequencies(spark, data_dir), 100)


LYRICS_WORD_CLOUD_SQL = f"""
WITH f AS ({WORD_FREQUENCIES_SQL}),
r AS (SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INT) AS rank, word, word_count FROM f)
SELECT * FROM r WHERE rank <= 100"""


def listener_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent words in the lyrics of each listener's songs."""
    return ly.listener_words(inputs.plays(spark, data_dir), tokenize_lyrics(spark, data_dir))


LISTENER_WORD_CLOUD_SQL = f"""
WITH t AS ({TOKENIZE_LYRICS_SQL}), w AS (SELECT artist_name, track_name, unnest(words) AS word FROM t),
c AS (SELECT listener_id, word, count(*) AS word_count FROM ({UNIQUE_SONGS_SQL}) JOIN w USING (artist_name, track_name) GROUP BY 1, 2),
r AS (SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY word_count DESC, word) AS INT) AS rank, word, word_count FROM c)
SELECT * FROM r WHERE rank <= 100"""


def backfill_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved play table with missing track ids filled in from the catalogue."""
    path = os.path.join(work_dir(spark, "completed_plays"), "plays")
    write_partitioned_plays(cat.backfill_track_ids(inputs.plays(spark, data_dir), read_table(spark, data_dir, "tracks")), path)
    return spark.read.parquet(path).drop("year", "month")


BACKFILL_TRACK_IDS_SQL = """
WITH t AS (SELECT lower(trim(track_name, ' ')) AS tk, lower(trim(artist_name, ' ')) AS ak, min(track_id) AS found FROM tracks GROUP BY 1, 2)
SELECT listener_id, end_time, artist_name, track_name, ms_played, coalesce(track_id, found) AS track_id,
       track_id IS NULL AND found IS NOT NULL AS id_added
FROM plays LEFT JOIN t ON tk = lower(trim(track_name, ' ')) AND ak = lower(trim(artist_name, ' '))"""


def unify_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved play table with one spelling for every artist and song."""
    path = work_dir(spark, "unified_plays")
    plays = os.path.join(path, "plays")
    write_partitioned_plays(unify_spellings(inputs.plays(spark, data_dir), os.path.join(path, "spellings")), plays)
    return spark.read.parquet(plays).drop("year", "month")


UNIFY_NAME_SPELLINGS_SQL = """
WITH p AS (SELECT *, trim(regexp_replace(lower(nfc_normalize(artist_name)), ' +', ' ', 'g'), ' ') AS a,
                  trim(regexp_replace(lower(nfc_normalize(track_name)), ' +', ' ', 'g'), ' ') AS t FROM plays),
va AS (SELECT a, artist_name AS best_artist, row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, artist_name) AS place
       FROM p GROUP BY 1, 2),
vt AS (SELECT a, t, track_name AS best_track, row_number() OVER (PARTITION BY a, t ORDER BY count(*) DESC, track_name) AS place
       FROM p GROUP BY 1, 2, 3)
SELECT listener_id, end_time, best_artist AS artist_name, best_track AS track_name, ms_played, track_id,
       artist_name IS DISTINCT FROM best_artist OR track_name IS DISTINCT FROM best_track AS renamed
FROM p JOIN va ON p.a IS NOT DISTINCT FROM va.a AND va.place = 1
JOIN vt ON p.a IS NOT DISTINCT FROM vt.a AND p.t IS NOT DISTINCT FROM vt.t AND vt.place = 1"""


def catalogue_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track, artist and audio-feature records that the kept plays lack, grouped into requests."""
    tables = [read_table(spark, data_dir, name) for name in ("tracks", "artists", "audio_features")]
    return fl.in_requests(fl.missing_records(inputs.kept(spark, data_dir), *tables), work_dir(spark, "fetch_list"))


MISSING_RECORDS_SQL = f"""
WITH {KEPT_CTE},
u AS (SELECT track_id, count(*) AS plays FROM kept WHERE track_id IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT track_id, artist_ids[1] AS artist_id FROM tracks WHERE artist_ids[1] IS NOT NULL)
SELECT 'track' AS kind, track_id AS id, plays FROM u WHERE NOT EXISTS (SELECT 1 FROM tracks x WHERE x.track_id = u.track_id)
UNION ALL
SELECT 'audio_features', track_id, plays FROM u WHERE NOT EXISTS (SELECT 1 FROM audio_features x WHERE x.track_id = u.track_id)
UNION ALL
SELECT 'artist', artist_id, CAST(sum(plays) AS BIGINT) FROM u JOIN c USING (track_id)
WHERE NOT EXISTS (SELECT 1 FROM artists x WHERE x.artist_id = c.artist_id) GROUP BY 2"""
