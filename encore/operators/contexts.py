"""Listening contexts: rule labels, their shares and pivots, and per-context suggestions.

Hours are those of the end time and ranges are inclusive; weekday 0 is Monday. The first rule
that matches wins. With audio columns present the full rule set applies; without them only the
time rules can, and ``workout`` is never assigned. A missing energy or tempo fails every test
that reads it: it is never replaced by a default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import WEEKDAY_NAMES, minutes
from encore.operators.enrich import nan_to_null
from encore.operators.patterns import unpivot_matrix
from encore.operators.prepare import LISTENER
from encore.operators.rankings import top_k

# Context labels in rule order.
CONTEXTS = ["workout", "commute", "work", "party", "relaxation", "other"]


def _between(c: Column, lo: int, hi: int) -> Column:
    return (c >= lo) & (c <= hi)


def _true(c: Column) -> Column:
    """The test holds; a test on a missing value does not."""
    return F.coalesce(c, F.lit(False))


def context_of(hour: Column, weekday: Column, energy: Column | None = None,
               tempo: Column | None = None) -> Column:
    """The context label; the time-only rules when ``energy`` and ``tempo`` are not given."""
    h, d = hour, weekday
    weekday_ = d <= 4
    weekend = d >= 5
    if energy is None or tempo is None:
        return (F.when(weekday_ & (_between(h, 7, 9) | _between(h, 16, 19)), "commute")
                .when(weekday_ & _between(h, 9, 17), "work")
                .when(weekend & _between(h, 20, 23), "party")
                .when(_between(h, 20, 23), "relaxation")
                .otherwise("other"))
    e, t = nan_to_null(energy), nan_to_null(tempo)
    yes = _true
    return (F.when(yes((_between(h, 5, 9) | _between(h, 17, 20)) & (e > 0.7) & (t > 120)), "workout")
            .when(weekday_ & (_between(h, 7, 9) | _between(h, 16, 19)), "commute")
            .when(yes(weekday_ & _between(h, 9, 17) & (e < 0.7)), "work")
            .when(yes(weekend & _between(h, 20, 23) & (e > 0.7)), "party")
            .when(yes(_between(h, 20, 23) & (e < 0.5)), "relaxation")
            .otherwise("other"))


def categorize_contexts(plays: DataFrame) -> DataFrame:
    """Add hour, weekday and ``context``; uses the audio rules when energy and tempo exist."""
    out = plays.withColumns({"hour": F.hour("end_time"), "weekday": F.weekday("end_time")})
    if "energy" in plays.columns and "tempo" in plays.columns:
        return out.withColumn("context", context_of(F.col("hour"), F.col("weekday"),
                                                    F.col("energy"), F.col("tempo")))
    return out.withColumn("context", context_of(F.col("hour"), F.col("weekday")))


def categorize_contexts_by_time(plays: DataFrame) -> DataFrame:
    """Add hour, weekday and the time-only ``context``."""
    out = plays.withColumns({"hour": F.hour("end_time"), "weekday": F.weekday("end_time")})
    return out.withColumn("context", context_of(F.col("hour"), F.col("weekday")))


def context_distribution(labelled: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Share of each key's plays in each context that occurs.

    Context counts are spread from one grouping pass per key, so no window over plays is needed.
    """
    counts = labelled.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        *[F.count_if(F.col("context") == c).alias(f"_c_{c}") for c in CONTEXTS])
    rows = F.array(*[F.struct(F.lit(c).alias("context"), F.col(f"_c_{c}").alias("_k")) for c in CONTEXTS])
    spread = counts.select(*keys, "_n", F.inline(rows)).where(F.col("_k") > 0)
    proportion = F.col("_k") / F.col("_n")
    return spread.select(*keys, "context", proportion.alias("proportion"),
                         (proportion * 100.0).alias("percentage"))


def context_minutes(labelled: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Minutes per context that occurs."""
    return labelled.groupBy(*keys, "context").agg(minutes(F.sum("ms_played")).alias("minutes_played"))


def _context_counts(labelled: DataFrame, group: list) -> DataFrame:
    return labelled.groupBy(*group).agg(*[F.count_if(F.col("context") == c).alias(c) for c in CONTEXTS])


def context_by_hour(labelled: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Play counts by hour x context; one column per context, always all six."""
    return _context_counts(labelled, [*keys, F.hour("end_time").alias("hour")])


def context_by_hour_long(wide: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """The hour x context matrix of :func:`context_by_hour` as long rows, zero cells kept."""
    return unpivot_matrix(wide, [*keys, "hour"], CONTEXTS, "context", "plays")


def context_by_weekday(labelled: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Play counts by weekday x context."""
    wide = _context_counts(labelled, [*keys, F.weekday("end_time").alias("weekday")])
    names = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("weekday") + 1)
    return wide.select(*keys, "weekday", names.alias("weekday_name"), *CONTEXTS)


def suggest_for_context(labelled: DataFrame, context: str = "workout", limit: int = 5,
                        keys: Sequence[str] = LISTENER) -> DataFrame:
    """Most played songs in one context; a label outside the six gives no rows."""
    rows = labelled.where((F.col("context") == F.lit(context)) & F.col("track_name").isNotNull()
                          & F.col("artist_name").isNotNull())
    agg = rows.groupBy(*keys, "track_name", "artist_name").agg(F.count("*").alias("play_count"))
    ranked = top_k(agg, keys, [F.col("play_count").desc(), F.col("track_name").asc(),
                               F.col("artist_name").asc()], limit)
    return ranked.select(*keys, "rank", "track_name", "artist_name", "play_count")
