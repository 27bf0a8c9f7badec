"""Words of saved lyrics: tokens per entry, frequencies over all entries, the top words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import lyrics_tokens
from encore.operators.catalog import SONG, unique_songs
from encore.operators.joins import fits_broadcast
from encore.operators.prepare import LISTENER
from encore.operators.rankings import top_k


def lyrics_text(lyrics: DataFrame) -> DataFrame:
    """Flatten saved entries to (artist_name, track_name, lyrics)."""
    return lyrics.select("artist_name", "track_name", F.col("lyrics_info.lyrics").alias("lyrics"))


def tokenize_lyrics(entries: DataFrame) -> DataFrame:
    """One row per entry with text, with ``words`` in text order. Each entry is tokenised alone."""
    return (entries.where(F.col("lyrics").isNotNull())
            .select("artist_name", "track_name", lyrics_tokens(F.col("lyrics")).alias("words")))


def word_frequencies(tokens: DataFrame) -> DataFrame:
    """Occurrences of each word over all entries; no stop words removed."""
    return (tokens.select(F.explode("words").alias("word"))
            .groupBy("word").agg(F.count("*").alias("word_count")))


def top_words(frequencies: DataFrame, limit: int = 100) -> DataFrame:
    """The most frequent words, ties by word in code-point order."""
    ranked = top_k(frequencies, (), [F.col("word_count").desc(), F.col("word").asc()], limit)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "word_count")


def listener_words(plays: DataFrame, tokens: DataFrame, limit: int = 100, keys: Sequence[str] = LISTENER) -> DataFrame:
    """The most frequent words in the lyrics of the songs that each listener played, skips included.

    A song counts once, however often it was played; every saved entry of it counts. Words are
    counted per song first, and reach a listener's songs as one row per song.
    """
    words = (tokens.select(*SONG, F.explode("words").alias("word")).groupBy(*SONG, "word").agg(F.count("*").alias("n"))
             .groupBy(*SONG).agg(F.collect_list(F.struct("word", "n")).alias("counts")))
    words = F.broadcast(words) if fits_broadcast(words) else words.hint("rebalance")
    counts = (unique_songs(plays, keys).join(words, SONG).select(*keys, F.inline("counts"))
              .groupBy(*keys, "word").agg(F.sum("n").alias("word_count")))
    ranked = top_k(counts, keys, [F.desc("word_count"), F.asc("word")], limit)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "word", "word_count")
