"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import Scratch


def _point_to_least(edges: DataFrame, keep: Column) -> DataFrame:
    """Link the chosen neighbours of every vertex, and the vertex, to its least neighbour.

    ``edges`` are (u, v) rows; a vertex of very many edges is one key of the join, which adaptive
    execution splits, since the aggregated side is rebalanced by a shuffle of its own.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    least = least.select("u", F.least("u", "m").alias("m")).hint("rebalance")
    return edges.join(least, "u").where(keep)


def connected_components(edges: DataFrame, scratch: Scratch, rounds: int = 60) -> DataFrame:
    """(node, component) for every vertex that has an edge; the component is its least vertex.

    ``edges`` has columns a and b of one orderable type; loops and repeats are harmless, rows with
    a null end are ignored. Alternates two steps until nothing changes: each vertex links its
    larger neighbours to its least neighbour, then its smaller ones. The number of edges never
    grows, and the rounds needed grow with the logarithm of the graph's size, also for long
    chains. An empty table gives an empty one.
    """
    now = scratch.save(edges.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                    F.least("a", "b").alias("v")).distinct(), "edges")
    state = None
    for _ in range(rounds):
        checksum = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if checksum == state:
            return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(now.select("v", "v")).distinct())
        state = checksum
        both = now.union(now.select("v", "u"))
        large = (_point_to_least(both, F.col("v") > F.col("u")).where("v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = _point_to_least(large, F.lit(True))
        small = small.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        now = scratch.save(small.select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct(), "edges")
    raise RuntimeError(f"components did not settle in {rounds} rounds")
