"""Song catalogue, play statistics, saved lyrics and the resumable lyrics lookup.

JSON outputs keep the export files' field names and write non-ASCII text as is. Play
statistics are written as two flat tables, the totals and one row per song, so no single row
has to hold the whole song list.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.catalog import SONG, match_lyrics
from encore.operators.lyrics import lyrics_text
from encore.operators.prepare import with_row_index
from encore.session import ensure_checkpoint_dir, work_dir
from encore.sources.ledger import read_json_if_saved

SONG_CATALOG = T.StructType([T.StructField("artistName", T.StringType()),
                             T.StructField("trackName", T.StringType())])

LYRICS_FILE = T.StructType([
    T.StructField("artistName", T.StringType()),
    T.StructField("trackName", T.StringType()),
    T.StructField("lyricsInfo", T.StructType([T.StructField("lyrics", T.StringType())])),
])

LYRICS_INFO = T.StructType([
    T.StructField("artist_name", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("song_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("primary_artist", T.StringType()),
    T.StructField("lyrics_url", T.StringType()),
])


def write_song_catalog(songs: DataFrame, path: str) -> None:
    """Save distinct songs as JSON lines with fields artistName and trackName."""
    (songs.select(F.col("artist_name").alias("artistName"), F.col("track_name").alias("trackName"))
     .write.mode("errorifexists").json(path))


def read_song_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved song list (JSON lines) back as (artist_name, track_name)."""
    return spark.read.schema(SONG_CATALOG).json(path).select(
        F.col("artistName").alias("artist_name"), F.col("trackName").alias("track_name"))


def write_play_stats(stats: DataFrame, path: str) -> None:
    """Save totalUniqueSongs and totalPlays under ``totals`` and the per-song list under ``songs``.

    ``stats`` is one row per song with play_count and total_ms_played.
    """
    songs = stats.select(F.col("artist_name").alias("artistName"), F.col("track_name").alias("trackName"),
                         F.col("play_count").alias("playCount"), F.col("total_ms_played").alias("totalMsPlayed"))
    songs.write.mode("errorifexists").json(os.path.join(path, "songs"))
    totals = (songs.agg(F.count("*").alias("totalUniqueSongs"),
                        F.coalesce(F.sum("playCount"), F.lit(0)).cast("bigint").alias("totalPlays"))
              .coalesce(1))
    totals.write.mode("errorifexists").json(os.path.join(path, "totals"))


def read_lyrics_file(spark: SparkSession, path: str) -> DataFrame:
    """Read saved lyrics entries (artistName, trackName, lyricsInfo.lyrics) as a lyrics table."""
    raw = spark.read.schema(LYRICS_FILE).json(path)
    return raw.select(F.col("artistName").alias("artist_name"), F.col("trackName").alias("track_name"),
                      F.col("lyricsInfo").alias("lyrics_info"))


def read_lyrics(spark: SparkSession, path: str) -> DataFrame:
    """A saved lyrics file as (artist_name, track_name, lyrics): the nested text of each entry."""
    return lyrics_text(read_lyrics_file(spark, path))


def read_saved_lyrics_info(spark: SparkSession, path: str) -> DataFrame | None:
    """What the lyrics lookup has saved under ``path`` so far, or None."""
    return read_json_if_saved(spark, LYRICS_INFO, path)


def export_lyrics_info(songs: DataFrame, hits: DataFrame, path: str, batch_size: int = 10,
                       batches_per_commit: int = 10_000, max_commits: int | None = None) -> int:
    """Look up lyrics pages for every song not yet saved under ``path`` and append the results.

    Songs already in the saved output are skipped, so a stopped run resumes where it left off
    and no song is written twice. Pending songs are matched in one distributed job and numbered
    densely; the numbered matches are staged once, partitioned by commit, and each commit then
    appends ``batch_size * batches_per_commit`` songs read from its own partition alone, so the
    appends together read the matches once. A stop loses at most one uncommitted append.
    ``max_commits`` stops early (for a bounded run). Returns the number of songs appended.
    """
    spark = songs.sparkSession
    ensure_checkpoint_dir(spark)
    saved = read_saved_lyrics_info(spark, path)
    pending = songs.select(*SONG).distinct()
    if saved is not None:
        pending = pending.join(saved.select(*SONG), SONG, "left_anti")
    matched = match_lyrics(pending, hits).checkpoint()
    per_commit = batch_size * batches_per_commit
    staging = work_dir(spark, "lyrics_info_staging")
    indexed = with_row_index(matched).withColumn(
        "_commit", F.floor(F.col("_idx") / per_commit).cast("bigint"))
    indexed.write.mode("errorifexists").partitionBy("_commit").parquet(staging)
    staged = spark.read.schema(indexed.schema).parquet(staging)
    n = staged.count()
    if n == 0:
        return 0
    commits = (n + per_commit - 1) // per_commit
    if max_commits is not None:
        commits = min(commits, max_commits)
    written = 0
    for c in range(commits):
        part = staged.where(F.col("_commit") == c).orderBy("_idx").drop("_idx", "_commit")
        part.write.mode("append").json(path)
        written += min(per_commit, n - c * per_commit)
    return written
