"""The catalogue records that enrichment of the plays still lacks, grouped into requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.prepare import with_row_index

#: How many ids one request to the catalogue service can name.
REQUEST_SIZES = {"track": 50, "audio_features": 100, "artist": 1}


def missing_records(kept: DataFrame, tracks: DataFrame, artists: DataFrame, audio_features: DataFrame) -> DataFrame:
    """(kind, id, plays): every id that the kept plays need and the catalogue lacks.

    A track's artist is the first that any of its records names; ``plays`` counts a play once however many
    records its track has. Null ids are left out, and a record counts as present whatever it holds.
    """
    played = kept.where("track_id is not null").groupBy("track_id").agg(F.count("*").alias("plays"))
    first_artist = F.try_element_at("artist_ids", F.lit(1)).alias("artist_id")
    credits = tracks.select("track_id", first_artist).where("artist_id is not null").distinct()
    credited = played.join(credits, "track_id").groupBy("artist_id").agg(F.sum("plays").alias("plays"))
    needs = [("track", "track_id", played, tracks), ("audio_features", "track_id", played, audio_features),
             ("artist", "artist_id", credited, artists)]
    return reduce(DataFrame.union, [
        needed.join(known.select(key), key, "left_anti").select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "plays")
        for kind, key, needed, known in needs])


def in_requests(missing: DataFrame, path: str) -> DataFrame:
    """Number the requests of each kind from 0, all of them full but the last; ``path`` is a new folder."""
    missing.write.parquet(path)
    saved = missing.sparkSession.read.schema(missing.schema).parquet(path)
    return reduce(DataFrame.union, [
        with_row_index(saved.where(F.col("kind") == kind), "place").select("kind", "id", "plays", F.floor(F.col("place") / size).alias("batch"))
        for kind, size in REQUEST_SIZES.items()])
