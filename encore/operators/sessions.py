"""Listening sessions: gap detection, one summary row per session, and statistics over them.

A session starts at a key's first play and wherever consecutive end times are more than the
threshold apart; a gap equal to the threshold continues it. Play order is end time, then
artist, title and duration, nulls first.

A plain window over each key would put a listener's whole history into one task, and a window
over its plays in any fixed time bucket would still put every play of a crowded bucket into one
task. Instead sessions are decided over distinct end times, one row per key and end time
(plays sharing a time are 0 apart), in fixed time buckets (an hour by default): the gap window
runs within each (key, bucket), and a window over the per-bucket summary, at most one row per
key and bucket, carries the previous bucket's last end time and the running session count
across bucket edges. A window then holds at most the distinct end times of one key in one
bucket, which the timestamps' precision bounds, whatever the number of plays.

That takes several shuffles of all plays. So the fullest bucket is measured before plays are
labelled: where none is crowded, as in any history of real listening, the same windows run over
the plays themselves, which are then shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import (
    MICROS_PER_MINUTE,
    MONTH_NAMES,
    WEEKDAY_NAMES,
    epoch_micros,
    micros_between,
    minutes_between,
)
from encore.operators.prepare import LISTENER, PLAY_COLUMNS, join_on_keys, most_alike
from encore.operators.rankings import top_k

GAP_MINUTES = 30
BUCKET_MINUTES = 60
#: Up to so many plays of one key in one time bucket are put in order by one task.
CROWD_PLAYS = 100_000
PLAY_ORDER = ["end_time", "artist_name", "track_name", "ms_played", "track_id"]

# Session length bins in minutes, left-closed: [0, 15), [15, 30), ..., [240, infinity).
LENGTH_BINS = [(0, "0-15min"), (15, "15-30min"), (30, "30-60min"),
               (60, "60-120min"), (120, "120-240min"), (240, "240min+")]


def _play_struct(plays: DataFrame) -> Column:
    """A play's fields after its end time, as far as ``plays`` has them, in play order."""
    return F.struct(*[F.col(c) for c in PLAY_ORDER[1:] if c in plays.columns])


def _time_groups(weighted: DataFrame, keys: Sequence[str], with_pairs: bool) -> DataFrame:
    """One row per key and end time: plays there, the first and last play in play order, and
    (``with_pairs``, where ``weighted`` has one row per artist and time) the same-artist pairs
    among them: plays of a non-null artist minus its distinct artists, since plays at one time are
    ordered by artist first. Combined map-side, so any number of plays sharing an end time shrinks
    to one row before it leaves its task."""
    aggs = [F.sum("_n").alias("_g_plays"),
            F.min(_play_struct(weighted)).alias("_g_first"),
            F.max(_play_struct(weighted)).alias("_g_last")]
    if with_pairs:
        named = F.when(F.col("artist_name").isNotNull(), F.col("_n")).otherwise(F.lit(0))
        aggs.append((F.sum(named) - F.count("artist_name")).alias("_g_pairs"))
    return weighted.groupBy(*keys, "end_time").agg(*aggs)


def _bucket(bucket_us: int) -> Column:
    return F.coalesce(F.floor(epoch_micros(F.col("end_time")) / F.lit(bucket_us)), F.lit(0)).alias("_bucket")


def _label_times(groups: DataFrame, threshold_us: int, keys: Sequence[str], bucket_us: int) -> DataFrame:
    """Session labels of each (key, end time), or of each play if ``groups`` are plays: ``_gap_us``
    from the key's previous end time, ``new_session``, ``session_id`` and, for times,
    ``_prev_artist`` (the last artist at that previous time).

    The gap window runs within (key, time bucket); a window over the per-bucket summary, at
    most one row per key and bucket, carries the previous bucket's last end time and the
    running session count across bucket edges.
    """
    # The keys travel as one struct, which is never null and equal where its fields are, nulls too.
    # So plain joins on it match null keys and keep the partitioning of the windows.
    values = [c for c in groups.columns if c not in keys]
    g = groups.select(F.struct(*keys, F.lit(0).alias("_")).alias("_key"), *values, _bucket(bucket_us))
    # The end times of groups are unique per key, so their later sort keys never decide anything;
    # they make both branches below read every column of the same rows, so Spark shuffles them once
    # and reuses that exchange instead of pruning one branch into a different plan.
    order = [c for c in [*PLAY_ORDER, "_g_plays", "_g_pairs", "_g_first", "_g_last"] if c in values]
    last_artist = F.col("_g_last.artist_name") if "_g_last" in values else F.lit(None).cast("string")
    w_in = Window.partitionBy("_key", "_bucket").orderBy(*order)
    inner = g.withColumns({"_prev": F.lag("end_time").over(w_in),
                           "_prev_artist": F.lag(last_artist).over(w_in)})
    inner = inner.withColumn("_gap_us", micros_between(F.col("_prev"), F.col("end_time"))).drop("_prev")
    inner = inner.withColumn(
        "_inner_breaks",
        F.sum(F.when(F.col("_gap_us") > threshold_us, 1).otherwise(0))
        .over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    summary = inner.groupBy("_key", "_bucket").agg(
        F.min("end_time").alias("_b_first"),
        F.max("end_time").alias("_b_last"),
        F.max_by(last_artist, F.col("end_time")).alias("_b_last_artist"),
        F.max("_inner_breaks").alias("_b_breaks"))
    w_b = Window.partitionBy("_key").orderBy("_bucket")
    summary = summary.withColumns({"_prev_last": F.lag("_b_last").over(w_b),
                                   "_prev_bucket_artist": F.lag("_b_last_artist").over(w_b)})
    summary = summary.withColumn(
        "_b_opens",
        F.when(F.col("_prev_last").isNull()
               | (micros_between(F.col("_prev_last"), F.col("_b_first")) > threshold_us), 1)
        .otherwise(0))
    summary = summary.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_b_opens") + F.col("_b_breaks"))
                   .over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    carried = ["_prev_last", "_prev_bucket_artist", "_b_opens", "_offset"]
    joined = inner.join(summary.select("_key", "_bucket", *carried), ["_key", "_bucket"])

    first_in_bucket = F.col("_gap_us").isNull()
    return joined.select(
        *[F.col("_key")[c].alias(c) for c in keys], *values,
        F.when(first_in_bucket, micros_between(F.col("_prev_last"), F.col("end_time")))
        .otherwise(F.col("_gap_us")).alias("_gap_us"),
        F.when(first_in_bucket, F.col("_b_opens") == 1)
        .otherwise(F.col("_gap_us") > threshold_us).alias("new_session"),
        (F.col("_offset") + F.col("_b_opens") + F.col("_inner_breaks") - 1).cast("bigint").alias("session_id"),
        F.when(first_in_bucket, F.col("_prev_bucket_artist")).otherwise(F.col("_prev_artist"))
        .alias("_prev_artist"))


def _labelled_times(kept: DataFrame, threshold_minutes: float, keys: Sequence[str],
                    bucket_minutes: int, with_pairs: bool = False) -> tuple[DataFrame, DataFrame]:
    """Distinct plays weighted by their copies (``_n``), and the session labels of their times."""
    threshold_us = int(round(threshold_minutes * MICROS_PER_MINUTE))
    bucket_us = int(bucket_minutes) * MICROS_PER_MINUTE
    weighted = kept.groupBy(*kept.columns).agg(F.count("*").alias("_n"))
    return weighted, _label_times(_time_groups(weighted, keys, with_pairs), threshold_us, keys, bucket_us)


def _session_core(kept: DataFrame, threshold_minutes: float, keys: Sequence[str],
                  bucket_minutes: int) -> DataFrame:
    """Distinct plays weighted by their number of copies, with their session labels.

    Exact copies are collapsed first (combined map-side, before any shuffle), so even a huge
    group of repeated rows becomes one weighted row. Sessions are decided over end times alone:
    plays sharing an end time are 0 apart and never split a session, so each window holds at
    most one row per distinct end time of its (key, bucket), however many plays share a time.
    The labels are joined back to the plays on (key, end time); adaptive execution splits a
    time that holds very many plays. Only the first play of an end time in play order carries
    the gap and can open a session. Adds ``_n``, ``_gap_us``, ``new_session`` and
    ``session_id``.
    """
    columns = kept.columns
    weighted, times = _labelled_times(kept, threshold_minutes, keys, bucket_minutes)
    t = times.select(*[F.col(c).alias(f"_t_{c}") for c in [*keys, "end_time"]],
                     "_g_first", "_gap_us", "new_session", "session_id")
    cond = [weighted[c].eqNullSafe(t[f"_t_{c}"]) for c in [*keys, "end_time"]]
    first = _play_struct(weighted) == F.col("_g_first")
    return weighted.join(t, cond).select(
        *columns, "_n",
        F.when(first, F.col("_gap_us")).otherwise(F.lit(0)).cast("bigint").alias("_gap_us"),
        (first & F.col("new_session")).alias("new_session"),
        "session_id")


def detect_sessions(kept: DataFrame, threshold_minutes: float = GAP_MINUTES,
                    keys: Sequence[str] = LISTENER, bucket_minutes: int = BUCKET_MINUTES,
                    crowd_plays: int = CROWD_PLAYS) -> DataFrame:
    """Add ``gap_minutes``, ``new_session`` and ``session_id`` (from 0 per key) to kept plays.

    One output row per input row. Where more than ``crowd_plays`` plays of a key share a time
    bucket, each distinct play is labelled once and expanded back to its copies, the later copies
    with a gap of 0 that never opens a session. Both ways give the same rows.
    """
    columns = [c for c in kept.columns if c not in ("gap_minutes", "new_session", "session_id")]
    bucket_us = int(bucket_minutes) * MICROS_PER_MINUTE
    if most_alike(kept, *keys, _bucket(bucket_us)) <= crowd_plays:
        labelled = _label_times(kept.select(*columns), int(round(threshold_minutes * MICROS_PER_MINUTE)), keys, bucket_us)
        return labelled.select(*columns, (F.col("_gap_us") / float(MICROS_PER_MINUTE)).alias("gap_minutes"), "new_session", "session_id")
    core = _session_core(kept.select(*columns), threshold_minutes, keys, bucket_minutes)
    copies = core.select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    later = F.col("_copy") > 1
    return copies.select(
        *columns,
        F.when(later, F.lit(0.0)).otherwise(F.col("_gap_us") / float(MICROS_PER_MINUTE)).alias("gap_minutes"),
        F.when(later, F.lit(False)).otherwise(F.col("new_session")).alias("new_session"),
        "session_id")


def _with_length(sessions: DataFrame, first_ms: Column, first_end: Column, keys: Sequence[str]) -> DataFrame:
    """Sessions from the start of their first play to their last end time."""
    start = F.timestamp_add("MILLISECOND", -F.coalesce(first_ms, F.lit(0)), first_end)
    return (sessions.withColumn("session_start", start)
            .select(*keys, "session_id", "session_start", "session_end",
                    minutes_between(F.col("session_start"), F.col("session_end")).alias("length_minutes"),
                    "tracks", "artists"))


def session_summary(sessions: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """One row per session from plays labelled by :func:`detect_sessions`.

    The start is the first play's end time minus that play's duration; the end is the latest
    end time; ``tracks`` counts plays and ``artists`` distinct non-null artists.
    """
    first = F.max(F.when(F.col("new_session"), F.col("ms_played")))  # Only a session's first play opens it.
    agg = sessions.groupBy(*keys, "session_id").agg(
        first.alias("_first_ms"), F.min("end_time").alias("_first_end"), F.max("end_time").alias("session_end"),
        F.count("*").alias("tracks"), F.countDistinct("artist_name").alias("artists"))
    return _with_length(agg, F.col("_first_ms"), F.col("_first_end"), keys)


def session_table(kept: DataFrame, threshold_minutes: float = GAP_MINUTES, keys: Sequence[str] = LISTENER) -> DataFrame:
    """One row per session straight from kept plays, as :func:`session_summary` of their labels.

    Times are cut into slots as long as the threshold, so no session can end and another begin
    within one slot. That leaves sessions to be decided between slots, from their first and last
    end times alone. Plays are combined by slot and artist before anything is shuffled, and never
    meet again as single rows. Titles travel only as far as they can decide a session's first play.
    """
    threshold_us = int(round(threshold_minutes * MICROS_PER_MINUTE))
    slot = F.floor(epoch_micros(F.col("end_time")) / F.lit(max(threshold_us, 1))).alias("_slot")
    parts = kept.groupBy(*keys, slot, "artist_name").agg(
        F.min(F.struct("end_time", "track_name", "ms_played")).alias("_first"), F.count("*").alias("_plays"))
    in_order = Window.partitionBy(*keys).orderBy("_slot")
    slots = (kept.groupBy(*keys, slot).agg(F.min("end_time").alias("_from"), F.max("end_time").alias("_to"))
             .withColumn("_gap_us", micros_between(F.lag("_to").over(in_order), F.col("_from"))))
    opens = F.when(F.col("_gap_us") <= threshold_us, 0).otherwise(1)
    slots = slots.select(*keys, "_slot", "_to", (opens == 1).alias("_opens"),
                         (F.sum(opens).over(in_order) - 1).cast("bigint").alias("session_id"))
    by_artist = join_on_keys(parts, slots, [*keys, "_slot"]).groupBy(*keys, "session_id", "artist_name").agg(
        F.min(F.when(F.col("_opens"), F.col("_first"))).alias("_first"), F.max("_to").alias("_to"), F.sum("_plays").alias("_plays"))
    first = F.when(F.col("_first").isNotNull(), F.struct("_first.end_time", "artist_name", "_first.track_name", "_first.ms_played"))
    agg = by_artist.groupBy(*keys, "session_id").agg(
        F.min(first).alias("_first"), F.max("_to").alias("session_end"),
        F.sum("_plays").cast("bigint").alias("tracks"), F.count("artist_name").alias("artists"))
    return _with_length(agg, F.col("_first.ms_played"), F.col("_first.end_time"), keys)


def session_statistics(summary: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Count, mean and exact median length, mean plays and artists, longest and shortest."""
    return summary.groupBy(*keys).agg(
        F.count("*").alias("total_sessions"),
        F.avg("length_minutes").alias("avg_session_length"),
        F.median("length_minutes").alias("median_session_length"),
        F.avg("tracks").alias("avg_tracks_per_session"),
        F.avg("artists").alias("avg_artists_per_session"),
        F.max("length_minutes").alias("longest_session_minutes"),
        F.min("length_minutes").alias("shortest_session_minutes"))


def approx_session_length_quantiles(summary: DataFrame, keys: Sequence[str] = LISTENER,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of session length from mergeable sketches."""
    q = F.percentile_approx("length_minutes", [0.5, 0.9], accuracy)
    return summary.groupBy(*keys).agg(q.alias("_q")).select(
        *keys, F.col("_q")[0].alias("p50_length_minutes"), F.col("_q")[1].alias("p90_length_minutes"))


def _spread(counts: DataFrame, keys: Sequence[str], rows) -> DataFrame:
    return counts.select(*keys, F.inline(F.array(*rows)))


def session_length_histogram(summary: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Sessions in six left-closed length bins; empty bins kept as 0."""
    length = F.col("length_minutes")
    bounds = [b for b, _ in LENGTH_BINS] + [None]
    conds = []
    for i in range(len(LENGTH_BINS)):
        lo, hi = bounds[i], bounds[i + 1]
        conds.append((length >= lo) if hi is None else ((length >= lo) & (length < hi)))
    counts = summary.groupBy(*keys).agg(*[F.count_if(c).alias(f"_b{i}") for i, c in enumerate(conds)])
    rows = [F.struct(F.lit(i).alias("bin_index"), F.lit(name).alias("bin"),
                     F.col(f"_b{i}").alias("sessions")) for i, (_, name) in enumerate(LENGTH_BINS)]
    return _spread(counts, keys, rows)


def session_starts_by_hour(summary: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Sessions per start hour; all 24 hours kept."""
    h = F.hour("session_start")
    counts = summary.groupBy(*keys).agg(*[F.count_if(h == i).alias(f"_h{i}") for i in range(24)])
    rows = [F.struct(F.lit(i).alias("hour"), F.col(f"_h{i}").alias("sessions")) for i in range(24)]
    return _spread(counts, keys, rows)


def session_starts_by_weekday(summary: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Sessions per start weekday (Monday 0); all seven kept."""
    d = F.weekday("session_start")
    counts = summary.groupBy(*keys).agg(*[F.count_if(d == i).alias(f"_d{i}") for i in range(7)])
    rows = [F.struct(F.lit(i).alias("weekday"), F.lit(n).alias("weekday_name"),
                     F.col(f"_d{i}").alias("sessions")) for i, n in enumerate(WEEKDAY_NAMES)]
    return _spread(counts, keys, rows)


def session_starts_by_month(summary: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Sessions per start month, years pooled; all twelve kept."""
    m = F.month("session_start")
    counts = summary.groupBy(*keys).agg(*[F.count_if(m == i).alias(f"_m{i}") for i in range(1, 13)])
    rows = [F.struct(F.lit(i).alias("month"), F.lit(n).alias("month_name"),
                     F.col(f"_m{i}").alias("sessions")) for i, n in enumerate(MONTH_NAMES, start=1)]
    return _spread(counts, keys, rows)


def artist_continuity(kept: DataFrame, threshold_minutes: float = GAP_MINUTES, keys: Sequence[str] = LISTENER,
                      bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Mean over sessions of two or more plays of (adjacent same-artist pairs / (plays - 1)).

    A null artist never continues a run. Pairs are counted per end time without ordering its
    plays: those within one time (copies included) come from its aggregate, and one more pair
    joins a time to the previous one when the last artist there equals the first artist here
    and no session starts in between. Titles, durations and ids play no part and are left out.
    """
    _, times = _labelled_times(kept.select(*keys, "end_time", "artist_name"),
                               threshold_minutes, keys, bucket_minutes, with_pairs=True)
    across = (~F.col("new_session")) & F.coalesce(
        F.col("_prev_artist") == F.col("_g_first.artist_name"), F.lit(False))
    per_session = times.groupBy(*keys, "session_id").agg(
        F.sum("_g_plays").alias("_plays"),
        F.sum(F.col("_g_pairs") + F.when(across, 1).otherwise(0)).alias("_same_pairs"))
    continuity = F.when(F.col("_plays") > 1, F.col("_same_pairs") / (F.col("_plays") - 1))
    return (per_session.groupBy(*keys)
            .agg(F.coalesce(F.avg(continuity), F.lit(0.0)).alias("avg_artist_continuity")))


def artist_changes(kept: DataFrame, threshold_minutes: float = GAP_MINUTES, keys: Sequence[str] = LISTENER,
                   bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """(artist_name, next_artist, times): how often a session goes from one artist straight to another.

    A play without an artist stands between its neighbours. Whether two plays share a session shows in
    their gap alone. Steps are found within time buckets, and between the last play of a bucket and the
    first of the next.
    """
    here = F.struct("end_time", "artist_name")
    bucket = F.floor(epoch_micros(F.col("end_time")) / F.lit(int(bucket_minutes) * MICROS_PER_MINUTE))
    stops = kept.select(*keys, "end_time", "artist_name").distinct().withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy("end_time", "artist_name")
    edges = stops.groupBy(*keys, "_bucket").agg(F.min(here).alias("_first"), F.max(here).alias("_last"))
    in_order = Window.partitionBy(*keys).orderBy("_bucket")
    steps = (stops.select(F.lag(here).over(inside).alias("_from"), here.alias("_to"))
             .union(edges.select(F.lag("_last").over(in_order), "_first")))
    gap = micros_between(F.col("_from.end_time"), F.col("_to.end_time"))
    changes = steps.where((gap <= int(round(threshold_minutes * MICROS_PER_MINUTE))) & F.expr("_from.artist_name <> _to.artist_name"))
    return (changes.groupBy(F.col("_from.artist_name").alias("artist_name"), F.col("_to.artist_name").alias("next_artist"))
            .agg(F.count("*").alias("times")))


def next_artists(changes: DataFrame, limit: int = 10) -> DataFrame:
    """For each artist of :func:`artist_changes`, the ``limit`` artists that follow most often.

    ``share`` is each one's part of all changes from the artist, those beyond the limit too.
    """
    best = top_k(changes, ["artist_name"], [F.desc("times"), F.asc("next_artist")], limit)
    totals = changes.groupBy("artist_name").agg(F.sum("times").alias("_all"))
    return best.join(totals, "artist_name").select("artist_name", "rank", "next_artist", "times", (F.col("times") / F.col("_all")).alias("share"))


def session_artist_variety(summary: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Mean of artists / plays over sessions of two or more plays; 0 when there are none."""
    ratio = F.when(F.col("tracks") > 1, F.col("artists") / F.col("tracks"))
    return summary.groupBy(*keys).agg(F.coalesce(F.avg(ratio), F.lit(0.0)).alias("avg_unique_artists_ratio"))


def session_type(tracks, artists):
    """single_artist, album_listening, variety or mixed; the first matching rule wins."""
    n, a = F.col(tracks), F.col(artists)
    return (F.when((n > 1) & (a == 1), "single_artist")
            .when((n > 3) & (a <= 2), "album_listening")
            .when((n > 1) & (a / n > 0.8), "variety")
            .otherwise("mixed"))


def session_types(summary: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Sessions of each type that occurs."""
    return (summary.groupBy(*keys, session_type("tracks", "artists").alias("session_type"))
            .agg(F.count("*").alias("sessions")))


__all__ = [
    "PLAY_COLUMNS",
    "detect_sessions",
    "session_summary",
    "session_table",
    "session_statistics",
    "approx_session_length_quantiles",
    "session_length_histogram",
    "session_starts_by_hour",
    "session_starts_by_weekday",
    "session_starts_by_month",
    "artist_continuity",
    "session_artist_variety",
    "session_types",
]
