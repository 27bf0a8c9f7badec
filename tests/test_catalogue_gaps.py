"""Missing catalogue records and their requests, names in one spelling, and plays that overlap."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from encore.operators.fetch_list import REQUEST_SIZES, in_requests
from encore.operators.overlap import overlapping_listening
from encore.operators.sessions import artist_changes, next_artists
from encore.operators.spellings import unify_spellings
from encore.plans import catalog
from tests.helpers import plays
from tests.support import assert_same_rows, data_root, duckdb_frame


def _check_requests(rows):
    batches = defaultdict(Counter)
    for r in rows:
        batches[r.kind][r.batch] += 1
    for kind, sizes in batches.items():
        last = len(sizes) - 1
        assert sorted(sizes) == list(range(last + 1)) and sizes[last] <= REQUEST_SIZES[kind]
        assert all(sizes[b] == REQUEST_SIZES[kind] for b in range(last))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_records(spark, scale):
    folder = os.path.join(data_root(), scale)
    found = catalog.catalogue_fetch_list(spark, folder)
    assert_same_rows(found.drop("batch"), duckdb_frame(folder, catalog.MISSING_RECORDS_SQL))
    _check_requests(found.collect())


def test_requests_are_full_over_many_parts(spark, scratch_dir):
    rows = [(kind, f"{kind}{i}", 1) for kind, n in [("track", 333), ("audio_features", 200), ("artist", 7)] for i in range(n)]
    found = in_requests(spark.createDataFrame(rows, "kind string, id string, plays long").repartition(9), os.path.join(scratch_dir, "x")).collect()
    assert sorted((r.kind, r.id, r.plays) for r in found) == sorted(rows)
    _check_requests(found)


def test_one_spelling_for_each_name(spark, scratch_dir):
    names = [("Beyoncé", "Halo"), ("Beyoncé", "HALO"), ("BEYONCÉ ", "halo"), ("Beyonce", "Halo"), ("beyoncé", "Halo  (Live)"),
             (None, "Halo"), (None, "halo"), (None, "halo"), ("Beyoncé", None), (None, None)]
    table = plays(spark, [("2024-01-01 10:00", a, t, 1) for a, t in names])
    first = unify_spellings(table, os.path.join(scratch_dir, "first"))
    b = "Beyoncé"
    expected = [(b, "HALO", True), (b, "HALO", False), (b, "HALO", True), ("Beyonce", "Halo", False), (b, "Halo  (Live)", True),
                (None, "halo", True), (None, "halo", False), (None, "halo", False), (b, None, False), (None, None, False)]
    assert Counter((r.artist_name, r.track_name, r.renamed) for r in first.collect()) == Counter(expected)
    again = unify_spellings(first.drop("renamed"), os.path.join(scratch_dir, "again"))
    assert not any(r.renamed for r in again.collect())


def test_overlapping_plays(spark):
    minute = 60_000
    table = plays(spark, [
        (1, "2024-01-01 10:04", "A", "a", 4 * minute, None), (1, "2024-01-01 10:06", "A", "b", 4 * minute, None),
        (1, "2024-01-01 10:10", "A", "c", 4 * minute, None),
        # Runs through several buckets, with a repeated play inside.
        (2, "2024-01-01 15:30", "A", "a", 300 * minute, None), (2, "2024-01-01 13:10", "A", "b", 20 * minute, None),
        (2, "2024-01-01 13:10", "A", "b", 20 * minute, None), (2, "2024-01-03 00:10", "A", "b", 20 * minute, None)])
    found = {r.listener_id: (r.hours_played * 60, r.hours_covered * 60, r.most_at_once) for r in overlapping_listening(table).collect()}
    assert found == {1: (pytest.approx(12), pytest.approx(10), 2), 2: (pytest.approx(360), pytest.approx(320), 3)}


def test_next_artists(spark):
    # One session A A B A C, one broken by a play without an artist, and plays that share a time.
    table = plays(spark, [
        *[(1, f"2024-01-01 10:0{i}", a, "t", 60_000, None) for i, a in enumerate("AABAC")],
        *[(2, f"2024-01-01 10:0{i}", a, "t", 60_000, None) for i, a in enumerate(["X", None, "Y"])],
        *[(3, "2024-01-01 10:00", a, "t", 60_000, None) for a in ["R", "Q", "P", "Q", None]]])
    found = {(r.artist_name, r["rank"], r.next_artist, r.times, r.share) for r in next_artists(artist_changes(table)).collect()}
    assert found == {("A", 1, "B", 1, 0.5), ("A", 2, "C", 1, 0.5), ("B", 1, "A", 1, 1.0), ("P", 1, "Q", 1, 1.0), ("Q", 1, "R", 1, 1.0)}
