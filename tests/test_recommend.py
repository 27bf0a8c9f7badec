"""Recommended songs: new to the listener, as many as wanted, and played later more often than others."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from encore.operators import recommend as rec
from encore.plans import inputs
from encore.plans.recommend import CUTOFF, recommend_new_music
from encore.tables import PLAYS
from tests.support import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_songs_that_are_played_later(spark, scale):
    folder = os.path.join(data_root(), scale)
    plays = inputs.plays(spark, folder)
    heard, later = (rec.songs_heard(plays.where(F.col("end_time") < CUTOFF if before else F.col("end_time") >= CUTOFF)).collect() for before in (True, False))
    known, played = ({(r.listener_id, r.artist_name, r.track_name) for r in rows} for rows in (heard, later))
    listeners, songs = {k[0] for k in known}, {k[1:] for k in known}
    rows = recommend_new_music(spark, folder).collect()
    chosen = {(r.listener_id, r.artist_name, r.track_name): r.heard_later for r in rows}
    assert len(chosen) == len(rows) == 10 * len(listeners) and not chosen.keys() & known
    assert {(r.listener_id, r["rank"]) for r in rows} == {(x, k) for x in listeners for k in range(1, 11)}
    assert all(k[1:] in songs and later == (k in played) for k, later in chosen.items())
    candidates = len(listeners) * len(songs) - len(known)
    share = sum(k[0] in listeners and k[1:] in songs for k in played - known) / candidates
    assert sum(chosen.values()) / len(chosen) >= 2 * share


def test_fewer_songs_than_wanted(spark, scratch_dir):
    songs = {1: "abc", 2: "bcd", 3: "abcdef"}
    rows = [(i, datetime(2023, 1, 1), "X", t, 40_000, None) for i, known in songs.items() for t in known]
    path = os.path.join(scratch_dir, "model")
    rec.train_recommender(rec.songs_heard(spark.createDataFrame(rows, PLAYS)), path, tastes=2)
    found = {(r.listener_id, r.track_name) for r in rec.recommend(spark, path, strongest=1).collect()}
    assert found == {(i, t) for i, known in songs.items() for t in set("abcdef") - set(known)}


def test_lists_count_through_tastes_by_weight(spark, scratch_dir):
    rows = [(i, [float((i * 7) % 50), float(i % 3)]) for i in range(50)]
    songs = spark.createDataFrame(rows, "id int, features array<float>").repartition(5)
    placed = {r.place: r.song for r in rec._taste_lists(songs, os.path.join(scratch_dir, "lists")).collect()}
    expected = [i for taste in (0, 1) for i, _ in sorted(rows, key=lambda r: (-r[1][taste], r[0]))]
    assert [placed[k] for k in range(100)] == expected
