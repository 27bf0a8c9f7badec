"""One spelling for every artist and song, so that rankings do not split a song over several."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.catalog import SONG
from encore.operators.joins import broadcast_if_small


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Composed (NFC), lower-cased names with single spaces between words and none around them."""
    return names.map(lambda n: re.sub(" +", " ", unicodedata.normalize("NFC", n).lower()).strip(" "), na_action="ignore")


def count_spellings(plays: DataFrame, path: str) -> DataFrame:
    """Save each spelling of each song with its number of plays and its plain names.

    Spark cannot compose Unicode text itself, so names pass through Python, but once per spelling and not
    once per play.
    """
    songs = plays.groupBy(*SONG).agg(F.count("*").alias("plays"))
    songs.select("*", plain_name("artist_name").alias("artist"), plain_name("track_name").alias("track")).write.parquet(path)
    return plays.sparkSession.read.parquet(path)


def _most_used(spellings: DataFrame, name: str, same: list[str]) -> DataFrame:
    """The spelling of ``name`` with most plays among rows alike in ``same``; ties to the least in code-point order."""
    votes = spellings.groupBy(*same, name).agg(F.sum("plays").alias("plays"))
    return votes.groupBy(*same).agg(F.min_by(name, F.struct(-F.col("plays"), F.col(name))).alias(f"best_{name}"))


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> list[Column]:
    return [left[c].eqNullSafe(right[c]) for c in columns]


def renamed_songs(spellings: DataFrame) -> DataFrame:
    """The spellings of :func:`count_spellings` that must change, with their best names."""
    artists = _most_used(spellings.where("artist is not null"), "artist_name", ["artist"])
    titles = _most_used(spellings.where("track is not null"), "track_name", ["artist", "track"])
    found = (spellings.join(artists, "artist", "left").join(titles, _same(spellings, titles, ["artist", "track"]), "left")
             .select(*SONG, "best_artist_name", "best_track_name"))
    return found.where("best_artist_name <> artist_name or best_track_name <> track_name")


def unify_spellings(plays: DataFrame, path: str) -> DataFrame:
    """Plays with the most used spelling of each artist and title, and ``renamed``: whether a name changed.

    Names that differ only in letter case, spaces or Unicode composition are the same; titles are compared
    within an artist, those without one together. Null names stay null. ``path`` is a new folder for the
    counted spellings. Only songs that change are joined with the plays.
    """
    changed = broadcast_if_small(renamed_songs(count_spellings(plays, path)))
    best = {c: F.coalesce(f"best_{c}", plays[c]).alias(c) for c in SONG}
    columns = [best.get(c, plays[c]) for c in plays.columns]
    renamed = F.col("best_artist_name").isNotNull() | F.col("best_track_name").isNotNull()
    return plays.join(changed, _same(plays, changed, SONG), "left").select(*columns, renamed.alias("renamed"))
