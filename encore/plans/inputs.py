"""Readers for the tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import enrich as en
from encore.operators.audio import classify_moods
from encore.operators.contexts import categorize_contexts
from encore.operators.prepare import kept_plays
from encore.tables import read_table


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plays")


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_plays(plays(spark, data_dir))


def with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.enrich_genres(kept(spark, data_dir), read_table(spark, data_dir, "tracks"),
                            read_table(spark, data_dir, "artists"))


def genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.explode_genres(with_genres(spark, data_dir))


def with_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.enrich_audio_features(kept(spark, data_dir), read_table(spark, data_dir, "audio_features"))


def fully_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept plays with genres, audio features, mood and context."""
    enriched = en.enrich(kept(spark, data_dir), read_table(spark, data_dir, "tracks"),
                         read_table(spark, data_dir, "artists"),
                         read_table(spark, data_dir, "audio_features"))
    return categorize_contexts(classify_moods(enriched)).drop("hour", "weekday")


def with_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorize_contexts(with_audio(spark, data_dir))
