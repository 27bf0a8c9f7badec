"""Catalogue enrichment of plays: genres of the first artist and audio features.

The catalogue stands in for remote lookups. Each dimension is first reduced to one row per key
(a refetched record takes all its values from one deterministic choice), so joins never add or
drop plays. The two dimensions are joined to each other before they meet the plays, which then
need a single join on ``track_id``. Plays without a track id must not reach one reducer as
one huge null key, so in a shuffled join they carry salted keys that match nothing.
The reduced dimension is measured first and broadcast only when it is within the broadcast
limit (see :mod:`encore.operators.joins`); catalogues can be large, so beyond the limit the
join shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import broadcast_if_small, fits_broadcast
from encore.operators.prepare import LISTENER

# The nine continuous audio features, in report order.
CONTINUOUS_FEATURES = ["danceability", "energy", "loudness", "speechiness", "acousticness",
                       "instrumentalness", "liveness", "valence", "tempo"]

# The eleven attached audio columns, in table order.
AUDIO_COLUMNS = ["danceability", "energy", "key", "loudness", "mode", "speechiness",
                 "acousticness", "instrumentalness", "liveness", "valence", "tempo"]

_DOUBLE_AUDIO = set(CONTINUOUS_FEATURES)
NULL_KEY_SALTS = 1024


def one_per_key(dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``; several records of a key give all values of the least one."""
    rec = F.min(F.struct(*[F.col(c) for c in columns])).alias("_r")
    return (dim.where(F.col(key).isNotNull()).groupBy(key).agg(rec)
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in columns]))


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def track_genres(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Per track id: the genres of its first artist as stored, and whether that artist is known."""
    t = one_per_key(tracks, "track_id", ["artist_ids"]).select(
        "track_id", F.try_element_at(F.col("artist_ids"), F.lit(1)).alias("_artist_id"))
    a = one_per_key(artists, "artist_id", ["genres"]).select(
        F.col("artist_id").alias("_artist_id"), "genres", F.lit(True).alias("_artist_found"))
    return (t.join(a, "_artist_id", "left")
            .select("track_id", F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"),
                    F.coalesce(F.col("_artist_found"), F.lit(False)).alias("artist_found")))


def track_audio(audio_features: DataFrame) -> DataFrame:
    """One audio record per track id, NaN read as null."""
    dim = one_per_key(audio_features, "track_id", AUDIO_COLUMNS)
    return dim.select("track_id", *[
        (nan_to_null(F.col(c)) if c in _DOUBLE_AUDIO else F.col(c)).alias(c) for c in AUDIO_COLUMNS])


def _attach(plays: DataFrame, dim: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Left-join ``dim`` on track_id, filling unmatched plays with ``defaults``.

    When the dimension measures within the broadcast limit it is broadcast and the plays are
    not shuffled at all. Otherwise both sides shuffle on the key, and a play without a track id
    gets a salted stand-in key that matches nothing (catalogue ids never start with U+0000), so
    those plays spread over many reducers instead of one.
    """
    columns = [c for c in plays.columns if c not in defaults]
    if fits_broadcast(dim):
        joined = plays.select(*columns).join(F.broadcast(dim), "track_id", "left")
        return joined.select(*columns, *[F.coalesce(F.col(k), v).alias(k) for k, v in defaults.items()])
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(NULL_KEY_SALTS))
    join_key = F.coalesce(F.col("track_id"), F.concat(F.lit("\u0000"), salt.cast("string")))
    left = plays.select(*columns, join_key.alias("_join_key"))
    # Rebalanced, so that the plays of a hit track can be split over several tasks.
    right = dim.withColumnRenamed("track_id", "_join_key").hint("rebalance")
    joined = left.join(right, "_join_key", "left")
    return joined.select(*columns, *[F.coalesce(F.col(k), v).alias(k) for k, v in defaults.items()])


def _empty_genres() -> Column:
    return F.array().cast("array<string>")


def enrich_genres(plays: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Add ``genres``: the first artist's genre list, or an empty list when unknown; never null."""
    dim = track_genres(tracks, artists).select("track_id", "genres")
    return _attach(plays, dim, {"genres": _empty_genres()})


def enrich_audio_features(plays: DataFrame, audio_features: DataFrame) -> DataFrame:
    """Add the eleven audio columns; all null when the track has no record."""
    dim = track_audio(audio_features)
    defaults = {c: F.lit(None).cast("double" if c in _DOUBLE_AUDIO else "int") for c in AUDIO_COLUMNS}
    return _attach(plays, dim, defaults)


def track_dimension(tracks: DataFrame, artists: DataFrame, audio_features: DataFrame) -> DataFrame:
    """One row per track id with its first artist's genres and its audio features."""
    genres = track_genres(tracks, artists).select("track_id", "genres")
    return genres.join(track_audio(audio_features), "track_id", "full")


def attach_track_dimension(plays: DataFrame, dim: DataFrame) -> DataFrame:
    """Left-join a :func:`track_dimension` table; unmatched plays get empty genres and null audio."""
    defaults = {"genres": _empty_genres()}
    defaults.update({c: F.lit(None).cast("double" if c in _DOUBLE_AUDIO else "int") for c in AUDIO_COLUMNS})
    return _attach(plays, dim, defaults)


def enrich(plays: DataFrame, tracks: DataFrame, artists: DataFrame,
           audio_features: DataFrame) -> DataFrame:
    """Genres and audio features with one join of the plays against a combined track dimension."""
    return attach_track_dimension(plays, track_dimension(tracks, artists, audio_features))


def explode_genres(enriched: DataFrame) -> DataFrame:
    """One row per play and genre, dropping null and empty genres; each row keeps the full play."""
    columns = [c for c in enriched.columns if c != "genres"]
    return (enriched.select(*columns, F.explode("genres").alias("genre"))
            .where(F.col("genre").isNotNull() & (F.col("genre") != "")))


def enrichment_coverage(kept: DataFrame, tracks: DataFrame, artists: DataFrame,
                        audio_features: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Distinct track ids played, and how many of them genre and audio lookups can match.

    A track counts as matched for genres when its record exists and its first artist is known,
    even when that artist has no genres.
    """
    played = kept.select(*keys, "track_id").distinct()
    genres = track_genres(tracks, artists).select("track_id", F.col("artist_found").alias("_g"))
    audio = audio_features.where(F.col("track_id").isNotNull()).select("track_id").distinct() \
        .withColumn("_f", F.lit(True))
    dim = genres.join(audio, "track_id", "full")
    matched = played.join(broadcast_if_small(dim), "track_id", "left")
    return matched.groupBy(*keys).agg(
        F.count("track_id").alias("distinct_tracks"),
        F.count_if(F.coalesce(F.col("_g"), F.lit(False))).alias("tracks_with_genres"),
        F.count_if(F.coalesce(F.col("_f"), F.lit(False))).alias("tracks_with_features"))
