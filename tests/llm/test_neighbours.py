"""Nearest neighbours by their recall against brute force."""

from __future__ import annotations

import numpy as np

from encore.llm.neighbours import nearest_neighbours, neighbour_graph
from encore.llm.tables import Scratch

SCHEMA = "vec_id long, embedding array<float>, node long, code string"


def table(spark, rows):
    return spark.createDataFrame([(k, v, 7, "extra") for k, v in rows], SCHEMA)


def test_recall_order_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3_000, 24)).astype(np.float32)
    found = nearest_neighbours(table(spark, [(k, v.tolist()) for k, v in enumerate(x)])).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3_000, 50):
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        near = unit @ unit[query]
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in rows], near[[r.vec_id for r in rows]], atol=1e-12)
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        near[query] = -2
        hits += len({r.vec_id for r in rows} & set(np.argsort(-near)[:5].tolist()))
    assert hits / (60 * 5) >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(k, [1.0, 0.0]) for k in range(40, 60)] + [(0, [0.0, 1.0]), (100, [2.0, 0.0]), (101, [1.0, 1.0]), (150, None), (200, [0.0, 0.0]),
                                                      (250, [1.0, None]), (300, [float("nan"), 1.0]), (350, []), (None, [1.0, 0.0]), (50, [1.0, 0.0])]
    found = {}
    for r in nearest_neighbours(table(spark, rows)).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert {q: [v[k] for k in sorted(v)] for q, v in found.items()} == {
        0: [101, 40, 41, 42, 43], 50: [40, 41, 42, 43, 44], 100: [40, 41, 42, 43, 44]}


def test_each_length_is_searched_on_its_own(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [1.0, 0.5]), (50, [1.0, 0.0, 0.0]), (51, [1.0, 0.0, 1.0]), (52, [1.0, 0.0, 0.0, 0.0])]
    found = sorted(tuple(r)[:3] for r in nearest_neighbours(table(spark, rows)).collect())
    assert found == [(0, 1, 1), (0, 2, 2), (50, 1, 51)]


def test_few_or_no_vectors(spark):
    assert [tuple(r)[:3] for r in nearest_neighbours(table(spark, [(0, [1.0]), (1, [1.0])])).collect()] == [(0, 1, 1)]
    assert nearest_neighbours(table(spark, [(0, [1.0])])).count() == 0
    assert nearest_neighbours(table(spark, [])).count() == 0


def test_small_partitions_keep_the_recall(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4_000, 24)).astype(np.float32)
    # What a table far larger than a partition meets: joins by shuffle, and partitions above the advisory size.
    large = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.openCostInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in large}
    codes = [(k, np.rint(v / np.abs(v).max() * 127).astype(np.int8).tobytes()) for k, v in enumerate(x)]
    try:
        for k, v in large.items():
            spark.conf.set(k, v)
        vectors = spark.createDataFrame(codes, "node long, code binary")
        edges = neighbour_graph(vectors, Scratch(spark, "graph")).select("node", "other").toPandas().to_numpy()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    near = (unit := x / np.linalg.norm(x, axis=1, keepdims=True)) @ unit.T
    np.fill_diagonal(near, -2)
    wanted = np.argsort(-near, axis=1)[:, :5]
    found = np.zeros(near.shape, bool)
    found[edges[:, 0], edges[:, 1]] = True
    recall = np.take_along_axis(found, wanted, 1).mean()
    assert recall >= 0.95, recall
