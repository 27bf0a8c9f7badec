"""Schemas of the input tables and a reader for a folder that holds them as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAYS = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("ms_played", T.LongType()),
    T.StructField("track_id", T.StringType()),
])

TRACKS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_ids", T.ArrayType(T.StringType())),
    T.StructField("duration_ms", T.LongType()),
])

ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("popularity", T.IntegerType()),
])

AUDIO_FEATURES = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("speechiness", T.DoubleType()),
    T.StructField("acousticness", T.DoubleType()),
    T.StructField("instrumentalness", T.DoubleType()),
    T.StructField("liveness", T.DoubleType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("time_signature", T.IntegerType()),
])

HISTORY_FILES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

LYRICS_HITS = T.StructType([
    T.StructField("song_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("primary_artist", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("hit_rank", T.IntegerType()),
])

LYRICS = T.StructType([
    T.StructField("artist_name", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("lyrics_info", T.StructType([T.StructField("lyrics", T.StringType())])),
])

SCHEMAS = {
    "plays": PLAYS,
    "tracks": TRACKS,
    "artists": ARTISTS,
    "audio_features": AUDIO_FEATURES,
    "history_files": HISTORY_FILES,
    "lyrics_hits": LYRICS_HITS,
    "lyrics": LYRICS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
