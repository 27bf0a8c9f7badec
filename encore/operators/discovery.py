"""Discovery: first listens of artists and genres, and distinct counts per month.

A first listen is every play at the entity's earliest end time, so tied and repeated plays at
that time all count. The earliest time is found with a grouped aggregate (combined map-side) and
joined back, rather than with a window: a window would put every play of a very popular artist
into one task. The aggregate is rebalanced by a shuffle of its own, without which adaptive
execution could not split a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.prepare import LISTENER, join_on_keys


def flag_first_listens(rows: DataFrame, entity: str = "artist_name",
                       keys: Sequence[str] = LISTENER) -> DataFrame:
    """Add ``is_first_listen``: the row is at its entity's earliest end time for its key.

    A null entity is never a first listen. Output has the input columns plus the flag.
    """
    columns = rows.columns
    firsts = (rows.where(F.col(entity).isNotNull())
              .groupBy(*keys, entity)
              .agg(F.min("end_time").alias("_first_time")).hint("rebalance"))
    joined = rows.join(firsts, [*keys, entity], "left")
    flag = F.coalesce(F.col("end_time") == F.col("_first_time"), F.lit(False))
    return joined.select(*columns, flag.alias("is_first_listen"))


def _month_keys(keys: Sequence[str]):
    return [*keys, F.year("end_time").alias("year"), F.month("end_time").alias("month")]


def monthly_unique_artists(kept: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Distinct non-null artists per calendar month (0 when all are null)."""
    return kept.groupBy(*_month_keys(keys)).agg(F.countDistinct("artist_name").alias("unique_artists"))


def approx_monthly_unique_artists(kept: DataFrame, keys: Sequence[str] = LISTENER,
                                  lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct artists per month from mergeable HLL sketches.

    Small months are counted exactly by the sketch's list mode; larger ones carry a relative
    error near ``1.04 / sqrt(2 ** lg_config_k)``. The sketches are merged map-side, so no month's
    artists are ever gathered in one place.
    """
    sketches = kept.groupBy(*_month_keys(keys)).agg(
        F.hll_sketch_agg("artist_name", lg_config_k).alias("_sketch"))
    return sketches.select(*keys, "year", "month",
                           F.hll_sketch_estimate("_sketch").alias("approx_unique_artists"))


def discovery_ratio(flagged: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Flagged rows / all rows per calendar month (rows, not distinct entities)."""
    return flagged.groupBy(*_month_keys(keys)).agg(
        (F.count_if("is_first_listen") / F.count("*")).alias("discovery_ratio"))


def _counts_at_time(rows: DataFrame, entity: str, keys: Sequence[str]) -> DataFrame:
    """Rows per (key, entity, end time), null entities and times included; combined map-side."""
    return rows.groupBy(*keys, entity, "end_time").agg(F.count("*").alias("_n"))


def _first_listens_per_month(at_time: DataFrame, entity: str, keys: Sequence[str]) -> DataFrame:
    # A null entity or time is left out inside the aggregates rather than by a filter, which
    # Catalyst would push below the shared per-time aggregate and so split its shuffle in two.
    firsts = at_time.groupBy(*keys, entity).agg(
        F.min("end_time").alias("_first_time"),
        F.min_by("_n", "end_time").alias("_n_first"))
    counted = F.when(F.col(entity).isNotNull() & F.col("_first_time").isNotNull(), F.col("_n_first"))
    return (firsts.groupBy(*keys, F.year("_first_time").alias("year"), F.month("_first_time").alias("month"))
            .agg(F.sum(counted).alias("first_listens"))
            .where(F.col("first_listens").isNotNull()))


def monthly_first_listens(rows: DataFrame, entity: str = "artist_name",
                          keys: Sequence[str] = LISTENER) -> DataFrame:
    """Rows at their entity's earliest end time, counted per key and calendar month.

    The same count as summing :func:`flag_first_listens` per month, from aggregates alone: rows
    are counted per (key, entity, end time), the earliest time of each entity keeps its count,
    and those counts are summed per month of that time. Every step combines map-side, so no
    play row is shuffled and a very popular entity shrinks before it leaves its task.
    Months without a first listen are absent.
    """
    return _first_listens_per_month(_counts_at_time(rows, entity, keys), entity, keys)


def monthly_discovery_ratio(rows: DataFrame, entity: str = "artist_name",
                            keys: Sequence[str] = LISTENER) -> DataFrame:
    """First-listen rows / all rows per calendar month, as :func:`discovery_ratio` of the
    flagged rows. Both counts come from one per-(key, entity, time) aggregate, so the rows
    are read and shuffled once."""
    month = [*keys, "year", "month"]
    at_time = _counts_at_time(rows, entity, keys)
    totals = at_time.groupBy(*keys, F.year("end_time").alias("year"), F.month("end_time").alias("month")) \
        .agg(F.sum("_n").alias("_rows"))
    firsts = _first_listens_per_month(at_time, entity, keys)
    # A null-safe join infers no not-null filters, which would otherwise be pushed into one
    # branch only and keep Spark from reusing the shared aggregate's shuffle.
    f = firsts.select(*[F.col(c).alias(f"_f_{c}") for c in month], "first_listens")
    joined = totals.join(f, [totals[c].eqNullSafe(f[f"_f_{c}"]) for c in month], "left")
    return joined.select(*month, (F.coalesce(F.col("first_listens"), F.lit(0)) / F.col("_rows"))
                         .alias("discovery_ratio"))


def monthly_unique_genres(genre_rows: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Distinct genres per month over play-genre rows."""
    return genre_rows.groupBy(*_month_keys(keys)).agg(F.countDistinct("genre").alias("unique_genres"))


def genre_vocabulary(enriched: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Every distinct genre a key heard and how many there are.

    Reads the stored genre lists, so an empty-string genre counts here; null elements do not.
    """
    genres = (enriched.select(*keys, F.explode("genres").alias("genre"))
              .where(F.col("genre").isNotNull())
              .distinct())
    counts = genres.groupBy(*keys).agg(F.count("*").alias("unique_genres_count"))
    return join_on_keys(genres, counts, keys).select(*keys, "genre", "unique_genres_count")
