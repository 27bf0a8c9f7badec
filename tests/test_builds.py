"""Jobs that save tables: resuming, file counts, and the session defaults."""

from __future__ import annotations

import os

from encore.operators import catalog as cat
from encore.plans import builds, inputs
from encore.session import build_session
from encore.sources import songs as sg
from encore.tables import LYRICS_HITS, PLAYS, read_table
from tests.support import data_root


def test_a_stopped_lyrics_lookup_is_resumed(spark):
    folder = os.path.join(data_root(), "sf0.001")
    songs, hits = cat.named_songs(inputs.plays(spark, folder)), read_table(spark, folder, "lyrics_hits")
    path = builds.lyrics_output(spark, folder, songs, hits)
    # A run that stops after its first twenty songs.
    sg.export_lyrics_info(songs, hits, path, batch_size=10, batches_per_commit=2, max_commits=1)
    assert sg.read_saved_lyrics_info(spark, path).count() == 20
    for _ in range(2):
        saved = builds.lyrics_info_export(spark, folder)
        assert saved.count() == saved.select("artist_name", "track_name").distinct().count() == songs.distinct().count()


def test_changed_plays_or_hits_give_a_new_lyrics_lookup(spark, scratch_dir):
    plays = [(1, None, "A", "x", 1, None), (1, None, "B", "y", 1, None)]
    hits = [(1, "X", "a", "u1", 1), (2, "y", "b & c", "u2", 1)]

    def looked_up(plays, hits):
        spark.createDataFrame(plays, PLAYS).write.mode("overwrite").parquet(os.path.join(scratch_dir, "plays.parquet"))
        spark.createDataFrame(hits, LYRICS_HITS).write.mode("overwrite").parquet(os.path.join(scratch_dir, "lyrics_hits.parquet"))
        return {r.artist_name: r.song_id for r in builds.lyrics_info_export(spark, scratch_dir).collect()}

    assert looked_up(plays, hits) == {"A": 1, "B": 2}
    assert looked_up(plays[:1], hits) == {"A": 1}
    assert looked_up(plays, hits[:1]) == {"A": 1, "B": None}
    assert looked_up(plays[::-1], hits[::-1]) == {"A": 1, "B": 2}


def test_saved_plays_have_few_files_and_all_rows(spark, scratch_dir):
    kept = inputs.kept(spark, os.path.join(data_root(), "sf0.001")).repartition(8)
    path = os.path.join(scratch_dir, "plays")
    builds.write_partitioned_plays(kept, path)
    months = [d for d, _, files in os.walk(path) if any(f.endswith(".parquet") for f in files)]
    files = [f for _, _, files in os.walk(path) for f in files if f.endswith(".parquet")]
    assert len(months) > 12 and len(files) <= 2 * len(months)
    assert spark.read.parquet(path).count() == kept.count()


def test_saved_builds_return_what_they_wrote(spark):
    folder = os.path.join(data_root(), "sf0.001")
    kept = inputs.kept(spark, folder)
    assert builds.enriched_plays_build(spark, folder).count() == kept.count()
    assert builds.session_table_build(spark, folder).agg({"tracks": "sum"}).first()[0] == kept.count()


def test_session_defaults_can_be_overridden(spark):
    provider = "spark.sql.streaming.stateStore.providerClass"
    session = build_session(sql_shuffle_partitions="8")
    assert "RocksDB" in session.conf.get(provider)
    session.conf.unset(provider)  # the session is shared by all tests
    assert session.conf.get("spark.sql.shuffle.partitions") == "8" and session.conf.get("spark.sql.adaptive.enabled") == "true"
