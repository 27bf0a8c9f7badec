"""The measured broadcast: size parsing, the byte measure, and equal results on both join paths."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from encore.operators import enrich as en
from encore.operators.joins import BROADCAST_LIMIT_CONF, byte_size, fits_broadcast, measured_bytes
from encore.operators.prepare import kept_plays
from encore.tables import read_table
from tests.support import assert_same_rows, data_root


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("text,expected", [("10485760b", 10485760), ("64MB", 64 << 20), ("2g", 2 << 30),
                                           ("-1", -1), ("512", 512)])
def test_byte_size(text, expected):
    assert byte_size(text) == expected


def test_byte_size_rejects_junk():
    with pytest.raises(ValueError):
        byte_size("ten megabytes")


def test_measured_bytes_counts_values(spark):
    df = spark.createDataFrame([("abc", ["x", "yz"], 1.0), (None, None, None), ("é", [], 2.0)],
                               "s string, a array<string>, d double")
    # Rows: 16 overhead each; "abc" 3, array 1+8 + 2+8, double 8; null text 0, null array 0,
    # double 8; "é" 2 bytes, empty array 0, double 8.
    assert measured_bytes(df) == (16 + 3 + 19 + 8) + (16 + 0 + 0 + 8) + (16 + 2 + 0 + 8)
    assert fits_broadcast(df, 1000) and not fits_broadcast(df, 10) and not fits_broadcast(df, -1)


@pytest.fixture
def tables(spark):
    d = os.path.join(data_root(), "odd")
    return (kept_plays(read_table(spark, d, "plays")), read_table(spark, d, "tracks"),
            read_table(spark, d, "artists"), read_table(spark, d, "audio_features"))


def test_both_join_paths_give_the_same_rows(spark, tables):
    plays, tracks, artists, audio = tables
    broadcast = en.enrich(plays, tracks, artists, audio)
    assert "BroadcastHashJoin" in plan_text(broadcast)
    expected = broadcast.toPandas()
    spark.conf.set(BROADCAST_LIMIT_CONF, "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = en.enrich(plays, tracks, artists, audio)
        assert "BroadcastHashJoin" not in plan_text(shuffled)
        assert_same_rows(shuffled, expected)
        assert shuffled.count() == plays.count()
    finally:
        spark.conf.unset(BROADCAST_LIMIT_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
