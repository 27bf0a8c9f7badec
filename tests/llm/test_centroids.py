"""Centroid clustering against the same rounds over plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from encore.llm.centroids import cluster

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def by_hand(rows, clusters, dims, rounds=10):
    """(vec_id, cluster, distance) of every usable row, and the last centroids."""
    held = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(held, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[:clusters]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in held]

    for _ in range(rounds):
        own = assign()
        for k in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(held, own) if c == k]
            if mine:
                centroids[k] = [sum(column) // len(mine) for column in zip(*mine)]
    return sorted((i, k, d) for (i, _), (d, k) in zip(held, assign())), centroids


@pytest.mark.parametrize("dims, leading", [(5, 2), (8, 16)])
def test_equals_plain_rounds(spark, dims, leading):
    rng = random.Random(dims)
    middles = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(5)]
    rows = [(i, [m + rng.gauss(0, 0.2) for m in rng.choice(middles)]) for i in range(400)]
    rows += [(400 + i, [float(rng.randrange(2)) for _ in range(dims)]) for i in range(60)]  # many ties
    rows += [(500, None), (501, []), (502, [1.0] * (dims + 1)), (503, [None] + [1.0] * (dims - 1)),
             (504, [float("nan")] * dims), (505, [float("inf")] * dims), (506, [0.0] * dims), (507, [-0.0004] * dims)]
    table = spark.createDataFrame([(i, v, "x", -1) for i, v in rows], SCHEMA).repartition(3)
    assigned, centroids = cluster(table, clusters=7, dims=dims, leading=leading)
    expected, last = by_hand(rows, 7, dims)
    assert sorted(map(tuple, assigned.collect())) == expected
    held = {r.cluster: r for r in centroids.collect()}
    assert [held[k].centroid for k in range(7)] == last
    assert sum(r.size for r in held.values()) == len(expected)
    assert sum(r.inertia for r in held.values()) == sum(d for *_, d in expected)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0], "x", 0), (2, [0.5, 1.0], "x", 0), (3, [9.0, 1.0], "x", 0)], SCHEMA)
    assigned, centroids = cluster(few, clusters=8, dims=2)
    expected, last = by_hand([(r.vec_id, r.embedding) for r in few.collect()], 8, 2)
    assert sorted(map(tuple, assigned.collect())) == expected and centroids.count() == len(last) == 3
    assigned, centroids = cluster(few.limit(0), dims=2)
    assert assigned.count() == centroids.count() == 0


def test_components_beyond_the_exact_range_are_an_error(spark):
    with pytest.raises(Exception, match="beyond"):
        cluster(spark.createDataFrame([(1, [1.5e5, 0.0], "x", 0)], SCHEMA), dims=2)
