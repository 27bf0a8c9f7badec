"""Song catalogue work: distinct songs, per-song totals, track-id resolution and lyrics matches.

A song is the pair (artist_name, track_name), compared exactly; these operators read every play
row, skips included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import name_key
from encore.operators.joins import broadcast_if_small, fits_broadcast
from encore.operators.prepare import LISTENER

SONG = ["artist_name", "track_name"]


def unique_songs(plays: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Distinct songs; a null name is a value of its own."""
    return plays.select(*keys, *SONG).distinct()


def song_play_stats(plays: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Plays and total milliseconds per song; a missing duration counts as 0."""
    return plays.groupBy(*keys, *SONG).agg(
        F.count("*").alias("play_count"),
        F.sum(F.coalesce(F.col("ms_played"), F.lit(0))).alias("total_ms_played"))


def play_totals(stats: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Distinct songs and plays, as a second aggregation over :func:`song_play_stats`."""
    return stats.groupBy(*keys).agg(
        F.count("*").alias("total_unique_songs"),
        F.sum("play_count").cast("bigint").alias("total_plays"))


def named_songs(plays: DataFrame) -> DataFrame:
    """Distinct songs with both names present."""
    return (plays.where(F.col("artist_name").isNotNull() & F.col("track_name").isNotNull())
            .select(*SONG).distinct())


def backfill_track_ids(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every play, with its missing track id filled in from the catalogue where a record matches.

    Ids that are there stay, also unknown ones. ``id_added`` marks the ids filled in. The songs
    without an id are looked up once each, not play by play; plays with an id take no part in the
    join, which spreads them over all tasks if it shuffles.
    """
    missing = F.col("track_id").isNull() & F.col("artist_name").isNotNull() & F.col("track_name").isNotNull()
    found = (resolve_track_ids(plays.where(missing).select(*SONG).distinct(), tracks).where("track_id is not null")
             .select(*SONG, F.lit(0).alias("_spread"), F.col("track_id").alias("_found")))
    found = F.broadcast(found) if fits_broadcast(found) else found.hint("rebalance")
    spread = F.when(missing, 0).otherwise(1 + F.pmod(F.xxhash64(*plays.columns), F.lit(1024)).cast("int"))
    joined = plays.withColumn("_spread", spread).join(found, [*SONG, "_spread"], "left")
    ids = F.coalesce("track_id", "_found").alias("track_id")
    return joined.select(*[ids if c == "track_id" else c for c in plays.columns], F.col("_found").isNotNull().alias("id_added"))


def resolve_track_ids(songs: DataFrame, tracks: DataFrame) -> DataFrame:
    """At most one catalogue id per song: the least id whose normalised names match.

    The catalogue is reduced to one row per normalised (title, artist) before the join, so the
    join is one-to-one, and is broadcast when it measures within the broadcast limit.
    """
    catalogue = (tracks.where(F.col("track_id").isNotNull())
                 .groupBy(name_key(F.col("track_name")).alias("_t"),
                          name_key(F.col("artist_name")).alias("_a"))
                 .agg(F.min("track_id").alias("track_id")))
    keyed = songs.select(*SONG, name_key(F.col("track_name")).alias("_t"),
                         name_key(F.col("artist_name")).alias("_a"))
    return keyed.join(broadcast_if_small(catalogue), ["_t", "_a"], "left").select(*SONG, "track_id")


GRAM = 3


def _substrings(text: Column, length: int) -> Column:
    """Every substring of that length in turn, or the whole text if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (length - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(length)))


def _rarest_substrings(artists: DataFrame, index: DataFrame) -> DataFrame:
    """For each ``_artist`` the substring of up to ``GRAM`` characters that the fewest hits contain."""
    counts = index.groupBy("_gram").agg(F.count("*").alias("_hits"))
    grams = artists.select("_artist", F.explode(F.array_distinct(_substrings(F.col("_artist"), GRAM))).alias("_gram"))
    return (grams.join(broadcast_if_small(counts), "_gram", "left").groupBy("_artist")
            .agg(F.min_by("_gram", F.struct(F.coalesce("_hits", F.lit(0)), "_gram")).alias("_gram")))


def match_lyrics(songs: DataFrame, hits: DataFrame) -> DataFrame:
    """The first lyrics hit per song, or nulls.

    A hit matches when its lower-cased title equals the song's and its lower-cased primary
    artist contains the song's lower-cased artist. Among matches the least (hit_rank, song_id)
    wins. Containment is not an equality, so an index lists each hit's id under the short
    substrings of its primary artist. A song looks up its title under the rarest substring of its
    artist, and only the hits found there are fetched and tested.
    """
    s = songs.select(*SONG, F.lower("track_name").alias("_title"), F.lower("artist_name").alias("_artist"))
    h = hits.where(F.col("primary_artist").isNotNull())
    performer = F.lower("primary_artist")
    grams = F.array_distinct(F.concat(F.array(F.lit("")), *[_substrings(performer, k) for k in range(1, GRAM + 1)]))
    index = h.select("song_id", F.xxhash64(F.lower("title")).alias("_title_hash"), F.explode(grams).alias("_gram"))
    rarest = _rarest_substrings(s.select("_artist").distinct(), index)
    asked = s.join(rarest.hint("rebalance"), "_artist").withColumn("_title_hash", F.xxhash64("_title"))
    found = asked.join(index, ["_title_hash", "_gram"]).select(*SONG, "_title", "_artist", "song_id")
    fetched = h.select("song_id", "title", "primary_artist", "url", "hit_rank")
    matches = found.join(fetched, "song_id").where((F.lower("title") == F.col("_title")) & performer.contains(F.col("_artist")))
    best = matches.groupBy(*SONG).agg(F.min_by(
        F.struct("song_id", "title", "primary_artist", "url"),
        F.struct("hit_rank", "song_id")).alias("_h"))
    return songs.select(*SONG).join(best, SONG, "left").select(
        *SONG, F.col("_h.song_id").alias("song_id"), F.col("_h.title").alias("title"),
        F.col("_h.primary_artist").alias("primary_artist"), F.col("_h.url").alias("lyrics_url"))
