"""Every job with a DuckDB statement of its result must match it, on two scales and on the
table copy full of nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from encore.plans import builds, catalog, enriched, listening, merge, sessions
from tests.support import assert_same_rows, data_root, duckdb_frame

MODULES = [listening, sessions, enriched, catalog, builds, merge]


def _cases():
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if not attr.endswith("_SQL") or attr in ("KEPT_CTE",):
                continue
            name = attr[:-4].lower()
            fn = getattr(mod, name, None)
            if callable(fn):
                yield pytest.param(mod, name, attr, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}")


CASES = list(_cases())


@pytest.mark.parametrize("mod,name,attr", CASES)
def test_matches_sql_at_sf001(spark, mod, name, attr):
    data_dir = os.path.join(data_root(), "sf0.01")
    assert_same_rows(getattr(mod, name)(spark, data_dir), duckdb_frame(data_dir, getattr(mod, attr)))


@pytest.mark.parametrize("mod,name,attr", CASES)
def test_matches_sql_on_odd_rows(spark, mod, name, attr):
    data_dir = os.path.join(data_root(), "odd")
    assert_same_rows(getattr(mod, name)(spark, data_dir), duckdb_frame(data_dir, getattr(mod, attr)))


def test_every_job_family_has_cases():
    names = {c.values[1] for c in CASES}
    for expected in ["basic_stats", "detect_sessions", "enrich_genres", "lyrics_word_cloud",
                     "ingest_history_exports", "listener_overview", "enriched_plays"]:
        assert expected in names
