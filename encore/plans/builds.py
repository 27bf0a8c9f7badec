"""Jobs that save tables: export ingestion, the report bundle, the enriched play table, the
session tables, the song catalogue and the lyrics lookup.

Each run writes into a new folder under the session's shared root and returns its result read
back from what it wrote, so the returned frame has a short lineage and reflects storage.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalog as cat
from encore.operators import discovery as disc
from encore.operators import patterns as pat
from encore.operators import rankings as rk
from encore.operators import sessions as ses
from encore.operators import streaks as stk
from encore.operators.prepare import LISTENER, PLAY_COLUMNS
from encore.plans import inputs
from encore.session import kept_dir, work_dir
from encore.sources import history as hist
from encore.sources import songs as sg
from encore.tables import read_table


def write_partitioned_plays(plays: DataFrame, path: str) -> None:
    """Save a play table partitioned by year and month of the end time.

    Plays are gathered by month before the write, so a month has few files, of the advisory
    partition size; adaptive execution splits a month that is larger.
    Rows are sorted by listener and end time within each written file, so Parquet's row-group
    statistics let a reader that filters on a listener or a time range skip most of a file.
    """
    (plays.withColumns({"year": F.year("end_time"), "month": F.month("end_time")})
     .hint("rebalance", "year", "month").sortWithinPartitions("year", "month", "listener_id", "end_time")
     .write.mode("errorifexists").partitionBy("year", "month").parquet(path))


def ingest_uploads(uploads: DataFrame, out_dir: str) -> DataFrame:
    """Load history uploads into ``out_dir``: ``plays`` (typed, partitioned by year and month),
    ``quarantine`` (corrupt uploads whole) and ``audit`` (one row per taken upload).

    Raises ``ValueError`` when no record loads. The parsed records are kept (memory, then disk)
    across the writes, so each body is parsed once; the body text itself is not kept, and the
    corrupt uploads are read again whole by their ids for the quarantine.
    """
    spark = uploads.sparkSession
    taken = hist.take_history_uploads(uploads)
    parsed = hist.parse_bodies(taken).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = parsed.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
        if not loaded:
            raise ValueError("no play record loaded from the history uploads")
        write_partitioned_plays(hist.loaded_records(parsed), os.path.join(out_dir, "plays"))
        corrupt_ids = parsed.where(F.col("is_corrupt")).select("upload_id")
        (taken.join(corrupt_ids, "upload_id", "left_semi").select(*taken.columns)
         .write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine")))
        hist.audit(parsed).write.mode("errorifexists").parquet(os.path.join(out_dir, "audit"))
    finally:
        parsed.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "audit"))


def history_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taken upload the records read and kept, and the reason it was quarantined, if it was."""
    return hist.triage(hist.parse_bodies(hist.take_history_uploads(read_table(spark, data_dir, "history_files"))))


def ingest_history_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of loading every ``*History*.json`` upload into a typed play table."""
    return ingest_uploads(read_table(spark, data_dir, "history_files"), work_dir(spark, "ingest"))


REPORT_WRITERS = 4
REPORT_RESULTS = ["basic_stats", "listening_by_hour", "listening_by_weekday", "listening_by_month",
                  "monthly_unique_artists", "artist_discovery_ratio", "top_artists_by_count",
                  "top_artists_by_time", "top_tracks_by_count", "top_tracks_by_time", "listening_heatmap",
                  "activity_coverage", "longest_streak"]


def write_report(kept: DataFrame, out_dir: str) -> DataFrame:
    """Save the core report bundle, one table per result, and return a manifest of row counts.

    Kept plays are written once, without their track ids, which no result depends on. The time
    patterns, heatmap, coverage and streak come from an hourly rollup of them; the overview and all
    four rankings from a rollup by song. That one is saved with a listener's songs side by side, so
    each task narrows them to the best few before they are shuffled, however many tasks there are.
    Only discovery and the monthly artists need the plays themselves. The result
    tables are written by a few concurrent jobs, so small results share the cluster instead of
    queueing behind each other.
    """
    spark = kept.sparkSession
    base = os.path.join(out_dir, "kept_plays")
    kept.select(*[c for c in PLAY_COLUMNS if c != "track_id"]).write.mode("errorifexists").parquet(base)
    plays = spark.read.parquet(base)
    rollups = []
    by_song = pat.song_rollup(plays, monthly=False).hint("rebalance", *LISTENER)
    for name, rollup in (("hourly_rollup", pat.hourly_rollup(plays)), ("song_rollup", by_song)):
        rollup.write.mode("errorifexists").parquet(os.path.join(out_dir, name))
        rollups.append(spark.read.parquet(os.path.join(out_dir, name)))
    hourly, songs = rollups
    results = {
        "basic_stats": pat.basic_stats(songs),
        "listening_by_hour": pat.listening_by_hour(hourly),
        "listening_by_weekday": pat.listening_by_weekday(hourly),
        "listening_by_month": pat.listening_by_month(hourly),
        "monthly_unique_artists": disc.monthly_unique_artists(plays),
        "artist_discovery_ratio": disc.monthly_discovery_ratio(plays),
        "top_artists_by_count": rk.top_artists_by_count(songs),
        "top_artists_by_time": rk.top_artists_by_time(songs),
        "top_tracks_by_count": rk.top_tracks_by_count(songs, summed=True),
        "top_tracks_by_time": rk.top_tracks_by_time(songs, summed=True),
        "listening_heatmap": pat.listening_heatmap(hourly),
        "activity_coverage": stk.activity_coverage(hourly),
        "longest_streak": stk.longest_streak(hourly),
    }

    def save(name: str) -> tuple[str, int]:
        path = os.path.join(out_dir, name)
        results[name].write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        manifest = list(pool.map(save, REPORT_RESULTS))
    return spark.createDataFrame(manifest, "result string, rows bigint")


def listening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the thirteen saved report tables."""
    return write_report(inputs.kept(spark, data_dir), work_dir(spark, "report"))


def build_enriched_plays(enriched: DataFrame, expected_rows: int | None, path: str) -> DataFrame:
    """Save the enriched play table partitioned by year and month; check the row count kept."""
    spark = enriched.sparkSession
    write_partitioned_plays(enriched, path)
    out = spark.read.parquet(path)
    if expected_rows is not None:
        got = out.count()
        if got != expected_rows:
            raise RuntimeError(f"enrichment changed the play count: {expected_rows} kept, {got} written")
    return out.drop("year", "month")


def enriched_plays_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved enriched play table: kept plays with genres, audio features, mood and context."""
    expected = inputs.kept(spark, data_dir).count()
    return build_enriched_plays(inputs.fully_enriched(spark, data_dir), expected,
                                os.path.join(work_dir(spark, "enriched"), "plays"))


def build_session_tables(kept: DataFrame, out_dir: str) -> DataFrame:
    """Save kept plays with their session ids and the per-session table; return the latter."""
    spark = kept.sparkSession
    labelled = os.path.join(out_dir, "plays")
    write_partitioned_plays(ses.detect_sessions(kept), labelled)
    summary_path = os.path.join(out_dir, "sessions")
    ses.session_summary(spark.read.parquet(labelled)).write.mode("errorifexists").parquet(summary_path)
    return spark.read.parquet(summary_path)


def session_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved per-session table."""
    return build_session_tables(inputs.kept(spark, data_dir), work_dir(spark, "sessions"))


def export_song_catalog(uploads: DataFrame, out_dir: str) -> DataFrame:
    """From raw export uploads, save the distinct song list and the play statistics.

    Every ``.json`` upload except the job's own outputs is read; corrupt ones are skipped whole.
    Skips count. Returns the per-song statistics read back.
    """
    spark = uploads.sparkSession
    parsed = hist.parse_bodies(hist.take_json_uploads(uploads), check_end_time=False)
    records = parsed.where(~F.col("is_corrupt")).select(F.explode("_records").alias("r")).select(
        F.col("r.artistName").alias("artist_name"), F.col("r.trackName").alias("track_name"),
        F.col("r.msPlayed").cast("bigint").alias("ms_played"))
    stats_path = os.path.join(out_dir, "song_stats")
    cat.song_play_stats(records, keys=()).write.mode("errorifexists").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    sg.write_song_catalog(stats.select(*cat.SONG), os.path.join(out_dir, "unique_songs"))
    sg.write_play_stats(stats, os.path.join(out_dir, "play_stats"))
    return stats


def song_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-song play counts and time from the raw export files, with both outputs saved."""
    return export_song_catalog(read_table(spark, data_dir, "history_files"), work_dir(spark, "song_catalog"))


def _fingerprint(table: DataFrame) -> str:
    """A text that changes with the rows of a table, whatever their order."""
    row = F.xxhash64(*table.columns)
    return "-".join(map(str, table.agg(F.count("*"), F.coalesce(F.bit_xor(row), F.lit(0)), F.coalesce(F.sum(row.cast("decimal(38,0)")), F.lit(0))).first()))


def lyrics_output(spark: SparkSession, data_dir: str, songs: DataFrame, hits: DataFrame) -> str:
    """Where the lyrics lookup of these songs and hits is kept; other songs or hits have another place."""
    inputs_read = hashlib.sha256(f"{_fingerprint(songs)} {_fingerprint(hits)}".encode()).hexdigest()[:16]
    return os.path.join(kept_dir(spark, "lyrics_info", data_dir), inputs_read)


def lyrics_info_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved lyrics lookup of every distinct song played.

    A run after a stopped one looks up only the songs that are not saved yet. Once the songs played
    or the search results have changed, the lookup begins anew.
    """
    songs, hits = cat.named_songs(inputs.plays(spark, data_dir)), read_table(spark, data_dir, "lyrics_hits")
    path = lyrics_output(spark, data_dir, songs, hits)
    sg.export_lyrics_info(songs, hits, path)
    return sg.read_saved_lyrics_info(spark, path)


LYRICS_INFO_EXPORT_SQL = """
WITH s AS (SELECT DISTINCT artist_name, track_name FROM plays
           WHERE artist_name IS NOT NULL AND track_name IS NOT NULL),
m AS (SELECT s.artist_name, s.track_name, h.song_id, h.title, h.primary_artist, h.url,
             row_number() OVER (PARTITION BY s.artist_name, s.track_name ORDER BY h.hit_rank, h.song_id) AS rn
      FROM s JOIN lyrics_hits h ON lower(h.title) = lower(s.track_name)
       AND h.primary_artist IS NOT NULL AND contains(lower(h.primary_artist), lower(s.artist_name)))
SELECT s.artist_name, s.track_name, m.song_id, m.title, m.primary_artist, m.url AS lyrics_url
FROM s LEFT JOIN m ON m.artist_name = s.artist_name AND m.track_name = s.track_name AND m.rn = 1"""

SONG_CATALOG_EXPORT_SQL = r"""
WITH u AS (SELECT * FROM history_files
           WHERE file_name LIKE '%.json' AND file_name NOT IN ('unique_songs.json', 'play_stats.json', 'lyrics_info.json')),
j AS (SELECT upload_id, body, try(CAST(json(body) AS JSON)) AS doc FROM u),
a AS (SELECT upload_id, CASE WHEN json_type(doc) = 'ARRAY' THEN doc
                             WHEN json_type(doc) = 'OBJECT' THEN json_array(doc) END AS arr FROM j),
r AS (SELECT upload_id, unnest(CAST(arr AS JSON[])) AS rec FROM a WHERE arr IS NOT NULL),
bad AS (SELECT DISTINCT upload_id FROM r
        WHERE json_type(rec) <> 'OBJECT'
           OR (json_extract(rec, '$.msPlayed') IS NOT NULL AND json_type(rec, '$.msPlayed') NOT IN ('NULL', 'UBIGINT', 'BIGINT'))
        UNION SELECT upload_id FROM a WHERE arr IS NULL),
ok AS (SELECT * FROM r WHERE upload_id NOT IN (SELECT upload_id FROM bad))
SELECT json_extract_string(rec, '$.artistName') AS artist_name, json_extract_string(rec, '$.trackName') AS track_name,
       count(*) AS play_count,
       CAST(sum(coalesce(CAST(json_extract(rec, '$.msPlayed') AS BIGINT), 0)) AS BIGINT) AS total_ms_played
FROM ok GROUP BY 1, 2"""

INGEST_HISTORY_EXPORTS_SQL = r"""
WITH u AS (SELECT * FROM history_files WHERE file_name LIKE '%History%.json'),
j AS (SELECT upload_id, listener_id, file_name, try(CAST(json(body) AS JSON)) AS doc FROM u),
a AS (SELECT upload_id, listener_id, file_name, CASE WHEN json_type(doc) = 'ARRAY' THEN doc
                             WHEN json_type(doc) = 'OBJECT' THEN json_array(doc) END AS arr FROM j),
r AS (SELECT upload_id, unnest(CAST(arr AS JSON[])) AS rec FROM a WHERE arr IS NOT NULL),
bad AS (SELECT DISTINCT upload_id FROM r
        WHERE json_type(rec) <> 'OBJECT'
           OR (json_extract(rec, '$.msPlayed') IS NOT NULL AND json_type(rec, '$.msPlayed') NOT IN ('NULL', 'UBIGINT', 'BIGINT'))
           OR (json_extract_string(rec, '$.endTime') IS NOT NULL AND NOT regexp_full_match(json_extract_string(rec, '$.endTime'),
               '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?'))),
n AS (SELECT upload_id, count(*) AS c FROM r GROUP BY 1)
SELECT a.upload_id, a.listener_id, a.file_name,
       CASE WHEN a.arr IS NULL OR bad.upload_id IS NOT NULL THEN 0 ELSE coalesce(n.c, 0) END AS records,
       a.arr IS NULL OR bad.upload_id IS NOT NULL AS is_corrupt
FROM a LEFT JOIN bad ON bad.upload_id = a.upload_id LEFT JOIN n ON n.upload_id = a.upload_id"""
