"""Properties that must hold on real-sized input: partitioning and input order do not matter,
a keyed run equals separate runs per listener, and totals are conserved."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from encore.operators import discovery as disc
from encore.operators import enrich as en
from encore.operators import rankings as rk
from encore.operators import sessions as ses
from encore.operators.prepare import kept_plays
from encore.tables import read_table
from tests.support import data_root


@pytest.fixture(scope="module")
def kept(spark):
    return kept_plays(read_table(spark, os.path.join(data_root(), "sf0.01"), "plays")).cache()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sessions_ignore_order_and_partitioning(spark, kept):
    base = ses.detect_sessions(kept)
    shuffled = ses.detect_sessions(kept.repartition(13).orderBy(F.rand(7)))
    assert _rows(base) == _rows(shuffled)


@pytest.mark.parametrize("bucket_minutes", [1, 7, 240, 1440, 100_000])
def test_sessions_do_not_depend_on_bucket_size(spark, kept, bucket_minutes):
    assert _rows(ses.detect_sessions(kept)) == _rows(ses.detect_sessions(kept, bucket_minutes=bucket_minutes))


def test_keyed_sessions_equal_single_listener_runs(spark, kept):
    keyed = ses.session_summary(ses.detect_sessions(kept))
    listeners = [r.listener_id for r in kept.select("listener_id").distinct().limit(3).collect()]
    for lid in listeners:
        alone = kept.where(F.col("listener_id") == lid).drop("listener_id")
        single = ses.session_summary(ses.detect_sessions(alone, keys=()), keys=())
        expect = keyed.where(F.col("listener_id") == lid).drop("listener_id")
        assert _rows(single) == _rows(expect)


def test_session_sizes_and_bins_sum(spark, kept):
    summary = ses.session_summary(ses.detect_sessions(kept))
    per_listener = kept.groupBy("listener_id").count()
    sizes = summary.groupBy("listener_id").agg(F.sum("tracks").alias("count"))
    assert _rows(per_listener) == _rows(sizes.select("listener_id", F.col("count").cast("bigint")))
    bins = ses.session_length_histogram(summary).groupBy("listener_id").agg(F.sum("sessions").alias("n"))
    counts = summary.groupBy("listener_id").agg(F.count("*").alias("n"))
    assert _rows(bins.select("listener_id", F.col("n").cast("bigint"))) == _rows(counts)


def test_enrichment_keeps_row_count(spark, kept):
    d = os.path.join(data_root(), "sf0.01")
    out = en.enrich(kept, read_table(spark, d, "tracks"), read_table(spark, d, "artists"),
                    read_table(spark, d, "audio_features"))
    assert out.count() == kept.count()
    assert out.where(F.col("genres").isNull()).count() == 0


def test_top_k_is_brute_force_top_k(spark, kept):
    got = {(r.listener_id, r.rank): (r.artist_name, r.play_count) for r in rk.top_artists_by_count(kept, 3).collect()}
    pdf = kept.where(F.col("artist_name").isNotNull()).groupBy("listener_id", "artist_name").count().toPandas()
    for lid, grp in pdf.groupby("listener_id"):
        best = sorted(zip(grp["artist_name"], grp["count"]), key=lambda x: (-x[1], x[0]))[:3]
        for i, (name, n) in enumerate(best, start=1):
            assert got[(lid, i)] == (name, n)


def test_approx_distinct_artists_meets_its_bounds(spark, kept):
    exact = {(r.listener_id, r.year, r.month): r.unique_artists for r in disc.monthly_unique_artists(kept).collect()}
    approx = {(r.listener_id, r.year, r.month): r.approx_unique_artists
              for r in disc.approx_monthly_unique_artists(kept).collect()}
    assert exact.keys() == approx.keys()
    within = 0
    for k, e in exact.items():
        a = approx[k]
        if e <= 10:
            assert a == e
        assert abs(a - e) <= 0.15 * max(e, 1)
        within += abs(a - e) <= 0.05 * max(e, 1)
    assert within >= 0.95 * len(exact)


def test_approx_session_quantiles_within_rank_tolerance(spark, kept):
    import math

    summary = ses.session_summary(ses.detect_sessions(kept))
    lengths = summary.groupBy("listener_id").agg(F.sort_array(F.collect_list("length_minutes")).alias("l"))
    truth = {r.listener_id: r.l for r in lengths.collect()}
    for r in ses.approx_session_length_quantiles(summary).collect():
        values = truth[r.listener_id]
        n = len(values)
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50_length_minutes), (0.9, r.p90_length_minutes)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - target) <= tol for p in positions)


def test_a_huge_group_of_copies_stays_whole(spark):
    from tests.helpers import plays

    rows = [("2023-01-01 10:00", "A", "x", 60000, "t1")] * 3000 + [
        ("2023-01-01 10:20", "B", "y", 60000, "t2"), ("2023-01-01 11:00", "B", "z", 60000, "t2")]
    df = plays(spark, rows).repartition(6)
    labelled = ses.detect_sessions(df)
    assert labelled.count() == 3002
    assert labelled.where(F.col("new_session")).count() == 2
    table = {r.session_id: (r.tracks, r.artists) for r in ses.session_table(df).collect()}
    assert table == {0: (3001, 2), 1: (1, 1)}
    cont = ses.artist_continuity(df).first().avg_artist_continuity
    # Session 0: 3000 copies of A then B, so 2999 same-artist pairs out of 3000; session 1 has one play.
    assert cont == pytest.approx(2999 / 3000)


@pytest.mark.parametrize("keys", [("listener_id",), ()])
def test_aggregate_discovery_equals_flagged_rows(spark, kept, keys):
    # Repeated rows and ties at an artist's first time must count once per row in both forms.
    doubled = kept.unionByName(kept.limit(500))
    flagged = disc.discovery_ratio(disc.flag_first_listens(doubled, keys=keys), keys)
    direct = disc.monthly_discovery_ratio(doubled, keys=keys)
    cols = [*keys, "year", "month"]
    got = {tuple(r[:-1]): r[-1] for r in direct.select(*cols, "discovery_ratio").collect()}
    exp = {tuple(r[:-1]): r[-1] for r in flagged.select(*cols, "discovery_ratio").collect()}
    assert got.keys() == exp.keys()
    assert all(abs(got[k] - exp[k]) < 1e-12 for k in exp)


def _brute_sessions(kept):
    """Sessions with one plain window per listener: the simple form the bucketed one must equal."""
    from pyspark.sql import Window
    w = Window.partitionBy("listener_id").orderBy(*[F.col(c).asc_nulls_first() for c in ses.PLAY_ORDER])
    gap = (F.unix_micros(F.col("end_time").cast("timestamp"))
           - F.unix_micros(F.lag("end_time").over(w).cast("timestamp"))) / 60_000_000.0
    labelled = kept.withColumns({"gap_minutes": gap, "_prev_artist": F.lag("artist_name").over(w)})
    labelled = labelled.withColumn("new_session", F.col("gap_minutes").isNull() | (F.col("gap_minutes") > 30))
    return labelled.withColumn("session_id", F.sum(F.col("new_session").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1)


def test_crowded_end_time_matches_plain_window(spark):
    from datetime import datetime, timedelta
    from encore.tables import PLAYS
    # Made-up plays: one listener with 400 distinct plays and 50 copies all ending at one minute,
    # inside a normal history with breaks, ties and null artists.
    t0 = datetime(2024, 3, 1, 20, 0)
    rows = [(7, t0, f"artist {i % 9}" if i % 13 else None, f"song {i}", 60_000 + i, None) for i in range(400)]
    rows += [(7, t0, "artist 1", "song 1", 60_001, None)] * 50
    for k in range(60):
        rows.append((7, t0 + timedelta(minutes=7 * k + (40 if k % 10 == 0 else 0)), f"artist {k % 3}",
                     f"tune {k}", 200_000, None))
        rows.append((8, t0 + timedelta(minutes=31 * k), "solo", f"tune {k}", 45_000, None))
    kept = spark.createDataFrame(rows, PLAYS)
    cols = ["listener_id", "end_time", "artist_name", "track_name", "ms_played", "gap_minutes",
            "new_session", "session_id"]
    def rows(df):
        return sorted((tuple(r) for r in df.select(*cols).collect()),
                      key=lambda r: tuple((x is not None, x) for x in r))
    assert rows(ses.detect_sessions(kept)) == rows(_brute_sessions(kept))
    brute = _brute_sessions(kept)
    pairs = brute.groupBy("listener_id", "session_id").agg(
        F.count("*").alias("n"),
        F.count_if(~F.col("new_session") & (F.col("_prev_artist") == F.col("artist_name"))).alias("p"))
    expected = pairs.groupBy("listener_id").agg(F.coalesce(F.avg(
        F.when(F.col("n") > 1, F.col("p") / (F.col("n") - 1))), F.lit(0.0)).alias("c"))
    got_c = {r[0]: r[1] for r in ses.artist_continuity(kept).collect()}
    exp_c = {r[0]: r[1] for r in expected.collect()}
    assert got_c.keys() == exp_c.keys()
    assert all(abs(got_c[k] - exp_c[k]) < 1e-12 for k in exp_c)


def test_approx_unique_artists_close_to_exact(spark, kept):
    exact = {(r[0], r[1], r[2]): r[3] for r in disc.monthly_unique_artists(kept).collect()}
    approx = {(r[0], r[1], r[2]): r[3] for r in disc.approx_monthly_unique_artists(kept).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(1, 0.03 * exact[k]) for k in exact)


def test_approx_session_quantiles_are_lengths_at_their_rank(spark, kept):
    import math
    summary = ses.session_table(kept)
    lengths = {}
    for r in summary.select("listener_id", "length_minutes").collect():
        lengths.setdefault(r[0], []).append(r[1])
    got = {r[0]: (r[1], r[2]) for r in ses.approx_session_length_quantiles(summary).collect()}
    assert got.keys() == lengths.keys()
    for lid, values in lengths.items():
        values.sort()
        n = len(values)
        for p, v in zip((0.5, 0.9), got[lid]):
            assert v in values
            # The sketch returns a stored value whose rank is within its error of p * n.
            rank_lo, rank_hi = values.index(v) + 1, n - values[::-1].index(v)
            assert rank_lo - 1 <= math.ceil(p * n) + n / 10_000 and rank_hi + 1 >= math.ceil(p * n) - n / 10_000


def test_crowded_sessions_are_labelled_alike(spark, kept):
    # Labelled as if every time bucket were crowded, and with plays repeated.
    twice = kept.union(kept.where("ms_played % 7 = 0"))
    plain, crowded = ses.detect_sessions(twice), ses.detect_sessions(twice, crowd_plays=0)
    assert plain.exceptAll(crowded).isEmpty() and crowded.exceptAll(plain).isEmpty()
