"""New music for each listener by collaborative filtering.

Implicit-feedback factorisation gives every song and every listener a weight in each of a few tastes,
learned from who played what. A listener's candidates are the songs that lead the listener's strongest
tastes. The lists are read as deep as the number of songs the listener knows, plus those wanted, so
enough new ones are left whatever the listener knows. Listeners and songs are never paired in full.
"""

from __future__ import annotations

import os

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.catalog import SONG
from encore.operators.joins import broadcast_if_small
from encore.operators.prepare import kept_plays, with_row_index
from encore.session import ensure_checkpoint_dir

TASTES = 16
#: How many of a listener's tastes give candidates.
STRONGEST = 3


def songs_heard(plays: DataFrame) -> DataFrame:
    """(listener_id, artist_name, track_name, plays) of the named songs that were not skipped."""
    return (kept_plays(plays).where("artist_name is not null and track_name is not null")
            .groupBy("listener_id", *SONG).agg(F.count("*").alias("plays")))


def _numbered(table: DataFrame, name: str, path: str) -> DataFrame:
    """Save distinct rows with a whole number each."""
    spark = table.sparkSession
    table.distinct().write.parquet(f"{path}-distinct")
    with_row_index(spark.read.schema(table.schema).parquet(f"{path}-distinct"), name).write.parquet(path)
    return spark.read.parquet(path)


def train_recommender(heard: DataFrame, path: str, tastes: int = TASTES, rounds: int = 10, seed: int = 7) -> None:
    """Learn tastes from what all listeners heard, and save the model with its listeners and songs.

    An empty table is an error.
    """
    spark = heard.sparkSession
    ensure_checkpoint_dir(spark)
    listeners = _numbered(heard.select("listener_id"), "listener", os.path.join(path, "listeners"))
    songs = _numbered(heard.select(*SONG), "song", os.path.join(path, "songs"))
    # Rebalanced, so that the listeners of a hit can be split over several tasks.
    numbered = heard.join(songs.hint("rebalance"), SONG).join(listeners.hint("rebalance"), "listener_id")
    numbered.select(F.col("listener").cast("int").alias("listener"), F.col("song").cast("int").alias("song"),
                    F.col("plays").cast("float").alias("plays")).write.parquet(os.path.join(path, "heard"))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    als = ALS(rank=tastes, maxIter=rounds, implicitPrefs=True, nonnegative=True, alpha=2.0, regParam=0.1, seed=seed, numUserBlocks=blocks,
              numItemBlocks=blocks, userCol="listener", itemCol="song", ratingCol="plays")
    als.fit(spark.read.parquet(os.path.join(path, "heard"))).write().save(os.path.join(path, "model"))


def _taste_lists(songs: DataFrame, path: str) -> DataFrame:
    """Every taste's songs by weight: ``place`` counts from 0 through the first taste's list, then the second's.

    The lists are sorted in ranges, which are saved with their number, and each range is counted on
    its own, so no task holds a whole list.
    """
    spark, order = songs.sparkSession, [F.col("taste"), F.desc("weight"), F.col("song")]
    listed = songs.select(F.posexplode("features").alias("taste", "weight"), F.col("id").alias("song"), "features")
    listed.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    listed = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = listed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return listed.withColumn("own", own).join(F.broadcast(starts), "part").select((F.col("start") + F.col("own")).alias("place"), "song", "features")


def recommend(spark: SparkSession, path: str, limit: int = 10, strongest: int = STRONGEST) -> DataFrame:
    """Each listener's ``limit`` best new songs by the model saved in ``path``, or all if fewer.

    Returns listener_id, rank from 1, artist_name and track_name.
    """
    model = ALSModel.load(os.path.join(path, "model"))
    heard, songs = (spark.read.parquet(os.path.join(path, name)) for name in ("heard", "songs"))
    count = songs.count()
    lists = _taste_lists(model.itemFactors, os.path.join(path, "taste_lists"))
    known = heard.groupBy("listener").agg(F.count("*").alias("known"))
    tastes = F.slice(F.sort_array(F.transform("features", lambda w, i: F.struct(w.alias("weight"), i.alias("taste"))), asc=False), 1, strongest)
    asked = (model.userFactors.select(F.col("id").alias("listener"), F.col("features").alias("likes"), F.explode(tastes).alias("t"))
             .join(known, "listener"))
    first = F.col("t.taste") * F.lit(count).cast("bigint")
    depth = F.least(F.col("known") + limit, F.lit(count))
    asked = asked.select("listener", "likes", F.explode(F.sequence(first, first + depth - 1)).alias("place"))
    score = F.aggregate(F.zip_with("likes", "features", lambda a, b: a * b), F.lit(0.0).cast("float"), lambda s, x: s + x)
    found = (asked.join(broadcast_if_small(lists), "place").select("listener", "song", score.alias("score")).distinct()
             .join(heard, ["listener", "song"], "left_anti"))
    best = Window.partitionBy("listener").orderBy(F.desc("score"), "song")
    chosen = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return (chosen.join(songs, "song").join(spark.read.parquet(os.path.join(path, "listeners")), "listener")
            .select("listener_id", "rank", *SONG))


def with_heard_later(recommended: DataFrame, later: DataFrame) -> DataFrame:
    """Add ``heard_later``: whether the listener is in ``later`` (as ``songs_heard``) with that song."""
    seen = later.select("listener_id", *SONG, F.lit(True).alias("seen"))
    return (recommended.join(seen, ["listener_id", *SONG], "left")
            .select("listener_id", "rank", *SONG, F.coalesce("seen", F.lit(False)).alias("heard_later")))
