"""Approximate nearest neighbours by a neighbour graph (NN-descent) and greedy graph search.

A neighbour of a neighbour is likely a neighbour. Every round joins the graph's edges with the
vectors they lead to, lets the neighbours of each vector meet, and keeps each vector's nearest.
Queries then walk the finished graph, always on from the nearest vectors seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import Scratch, read_table

LIST_SIZE = 48
FIRST_PASSES, FIRST_BLOCK, FIRST_EDGES = 8, 1024, 16
SETTLED = 0.1
MOST_ROUNDS, MOST_STEPS = 30, 200
BEAM = 48
MEETING = 128
FROM_MEETING = 6
TASK_ROWS = 1_000_000
QUERY_EVERY = 50

_EDGES = "node long, other long, nearness float, fresh boolean"


def _unit(codes: pa.Array) -> np.ndarray:
    """Unit vectors from their stored codes, one signed byte per component."""
    raw = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    x = np.frombuffer(b"".join(raw.to_pylist()), np.int8).reshape(len(raw), -1).astype(np.float32)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _edges(node: np.ndarray, other: np.ndarray, nearness: np.ndarray, fresh: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(node), pa.array(other), pa.array(nearness.astype(np.float32)), pa.array(fresh)],
                           ["node", "other", "nearness", "fresh"])


def _nearest(edges: DataFrame, size: int) -> DataFrame:
    """Each node's ``size`` nearest others. An edge known before is not fresh."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[b[c].to_numpy(zero_copy_only=False) for c in ("node", "other", "nearness", "fresh")] for b in batches]
        if not held:
            return
        node, other, nearness, fresh = map(np.concatenate, zip(*held))
        order = np.lexsort((fresh, other, node))
        node, other, nearness, fresh = node[order], other[order], nearness[order], fresh[order]
        first = np.ones(len(node), bool)
        first[1:] = (node[1:] != node[:-1]) | (other[1:] != other[:-1])
        node, other, nearness, fresh = node[first], other[first], nearness[first], fresh[first]
        order = np.lexsort((-nearness, node))
        rank = np.arange(len(node)) - np.searchsorted(node, node)
        order = order[rank < size]
        yield _edges(node[order], other[order], nearness[order], fresh[order])
    return edges.mapInArrow(select, _EDGES)


def _dealt(edges: DataFrame, rows: int) -> DataFrame:
    """By node, in tasks of bounded size: no node has more edges than vectors that met it."""
    return edges.repartition(rows // TASK_ROWS + 1, "node")


def _first_edges(vectors: DataFrame, count: int, dims: int, seed: int, size: int) -> DataFrame:
    """Nearest others within blocks of vectors that lie on the same sides of random planes."""
    planes = np.random.default_rng(seed).normal(size=(dims, 16)).astype(np.float32)

    def side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sides = (_unit(b["code"]) @ planes > 0) @ (1 << np.arange(16))
            yield pa.record_batch([pa.array(sides.astype(np.int32)), b["node"], b["code"]], ["sides", "node", "code"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), FIRST_BLOCK):
                part = batch.slice(start, FIRST_BLOCK)
                x, node = _unit(part["code"]), part["node"].to_numpy()
                if len(x) < 2:
                    continue
                near = x @ x.T
                np.fill_diagonal(near, -2)
                k = min(size, len(x) - 1)
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                yield _edges(np.repeat(node, k), node[best].ravel(), np.take_along_axis(near, best, 1).ravel(), np.ones(len(x) * k, bool))

    return (vectors.mapInArrow(side, "sides int, node long, code binary")
            .repartitionByRange(count // 20_000 + 1, "sides", "node").sortWithinPartitions("sides", "node").mapInArrow(meet, _EDGES))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each centre that have not met; keep what improves a member's list.

    Rows come sorted by centre. Centres of very many members have several meetings.
    """
    for batch in batches:
        centre, member = (batch[c].to_numpy() for c in ("centre", "member"))
        fresh, bar = batch["fresh"].to_numpy(zero_copy_only=False), batch["bar"].to_numpy()
        x = _unit(batch["code"])
        begin = np.flatnonzero(np.concatenate([[True], centre[1:] != centre[:-1]]))
        length = np.diff(np.append(begin, len(centre)))
        begin = np.concatenate([np.arange(a, a + n, MEETING) for a, n in zip(begin, length)])
        length = np.diff(np.append(begin, len(centre)))
        order = np.argsort(length)  # meetings of like size share an array
        begin, length = begin[order], length[order]
        for k in range(0, len(begin), 64):
            start, size = begin[k:k + 64, None], length[k:k + 64, None]
            place = np.arange(size.max())[None]
            there = place < size
            row = np.minimum(start + place, len(centre) - 1)
            v = x[row]
            near = v @ v.transpose(0, 2, 1)
            new = fresh[row] & there
            good = near > bar[row][:, :, None]
            good &= (new[:, :, None] | new[:, None, :]) & there[:, :, None] & there[:, None, :]
            good &= member[row][:, :, None] != member[row][:, None, :]
            near[~good] = -2
            # Each member takes the nearest few from a meeting; it has dozens of meetings a round.
            kept = min(FROM_MEETING, near.shape[2])
            best = np.argpartition(-near, kept - 1, axis=2)[:, :, :kept]
            group, i, k = np.nonzero(np.take_along_axis(near, best, 2) > -2)
            j = best[group, i, k]
            yield _edges(member[row[group, i]], member[row[group, j]], near[group, i, j], np.ones(len(group), bool))


def neighbour_graph(vectors: DataFrame, scratch: Scratch, size: int = LIST_SIZE) -> DataFrame:
    """Edges (node, other, nearness, fresh) to the ``size`` nearest others of each vector, nearly.

    ``vectors`` has a distinct ``node`` and its ``code``. Rounds end once few edges are new.
    """
    count, dims = vectors.agg(F.count("*"), F.max(F.length("code"))).first()
    first = [_first_edges(vectors, count, dims or 1, seed, FIRST_EDGES) for seed in range(FIRST_PASSES)]
    graph = first[0]
    for more in first[1:]:
        graph = graph.union(more)
    graph = scratch.save(_nearest(_dealt(graph, count * FIRST_EDGES * FIRST_PASSES), size), "graph")
    for turn in range(MOST_ROUNDS + 1):
        edges, fresh = graph.agg(F.count("*"), F.count_if("fresh")).first()
        if fresh <= SETTLED * edges:
            return graph
        if turn == MOST_ROUNDS:
            raise RuntimeError(f"the neighbour graph did not settle in {MOST_ROUNDS} rounds")
        bars = graph.groupBy("node").agg(F.when(F.count("*") >= size, F.min("nearness")).otherwise(-2.0).cast("float").alias("bar"))
        members = vectors.join(bars, "node").select(F.col("node").alias("member"), "code", "bar").hint("rebalance", "member")
        both = graph.select(F.explode(F.array(F.struct(F.col("node").alias("centre"), F.col("other").alias("member"), "fresh"),
                                              F.struct(F.col("other").alias("centre"), F.col("node").alias("member"), "fresh"))).alias("e"))
        # Centres of very many members are dealt out in several meetings, anew each round. All others are
        # whole in one task: unlike a rebalanced table, this one is never cut again.
        crowds = (graph.groupBy(F.col("other").alias("centre")).agg(F.ceil((F.count("*") + size) / MEETING).alias("meetings"))
                  .where("meetings > 1"))
        meeting = F.coalesce(F.pmod(F.xxhash64("centre", "member", F.lit(turn)), "meetings"), F.lit(0))
        met = (both.select("e.*").join(crowds, "centre", "left").withColumn("meeting", meeting).drop("meetings")
               .join(members, "member").repartition("centre", "meeting")
               .sortWithinPartitions("centre", "meeting").select("centre", "member", "fresh", "bar", "code").mapInArrow(_meet, _EDGES))
        known = graph.withColumn("fresh", F.lit(False))
        graph = scratch.save(_nearest(_dealt(known.union(met), 4 * edges), size), "graph")


def search_graph(graph: DataFrame, vectors: DataFrame, queries: DataFrame, scratch: Scratch, beam: int = BEAM) -> DataFrame:
    """(node, other, nearness) of the ``beam`` nearest others found for each of ``queries`` (node).

    Each query starts from its own list, and follows the lists of its nearest until all are seen.
    """
    asked = queries.join(vectors, "node").select("node", F.col("code").alias("query_code"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            near = np.einsum("ij,ij->i", _unit(b["query_code"]), _unit(b["code"]))
            yield _edges(b["node"].to_numpy(), b["other"].to_numpy(), near, np.ones(len(near), bool))

    best = Window.partitionBy("node").orderBy(F.desc("nearness"), "other")
    links = graph.select(F.col("node").alias("other"), F.col("other").alias("next"))
    found = graph.join(queries, "node", "left_semi").withColumn("fresh", F.lit(True))
    for _ in range(MOST_STEPS):
        found = scratch.save(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= beam).drop("rank"), "found")
        ahead = found.where("fresh")
        if ahead.isEmpty():
            return found.select("node", "other", "nearness")
        new = (ahead.select("node", "other").join(links, "other").select("node", F.col("next").alias("other")).where("node <> other")
               .distinct().join(found, ["node", "other"], "left_anti"))
        new = new.join(vectors.select(F.col("node").alias("other"), "code"), "other").join(asked, "node")
        found = (found.withColumn("fresh", F.lit(False))
                 .union(new.select("node", "other", "query_code", "code").mapInArrow(compare, _EDGES)))
    raise RuntimeError(f"the graph search did not end in {MOST_STEPS} steps")


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = []
        for x in batch["embedding"]:
            v = np.array(x.as_py(), float)
            codes.append(np.rint(v / np.abs(v).max() * 127).astype(np.int8).tobytes())
        yield pa.record_batch([batch["node"], pa.array(codes, pa.binary())], ["node", "code"])


def _cosine(a: Column, b: Column) -> Column:
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def nearest_neighbours(embeddings: DataFrame, wanted: int = 5, every: int = QUERY_EVERY) -> DataFrame:
    """The ``wanted`` nearest others of each row whose ``vec_id`` is divisible by ``every``.

    ``embeddings`` has vec_id and embedding. Returns query_id, rank from 1, vec_id and score, the
    cosine in double precision; ties go to the smaller vec_id. Vectors that are null, empty, zero,
    hold null, NaN or infinite components, or lack an id, take no part. Only vectors of the same
    length are neighbours; each length is searched on its own. Equal vectors are one node of the
    graph, of which the copies with the smallest ids are returned, so no number of copies crowds a
    list. Other columns are not read.
    """
    scratch = Scratch(embeddings.sparkSession, "neighbours")
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0)")
    # A length that no query has, or a single vector only, has no answers.
    lengths = (usable.groupBy(F.size("embedding").alias("length"))
               .agg(F.count("*").alias("rows"), F.count_if(F.col("vec_id") % every == 0).alias("asked"))
               .where("rows > 1 and asked > 0").orderBy("length").collect())
    found = [_nearest_of_length(usable.where(F.size("embedding") == n), wanted, every, scratch) for n in [r["length"] for r in lengths] or [0]]
    return reduce(DataFrame.union, found)


def _nearest_of_length(usable: DataFrame, wanted: int, every: int, scratch: Scratch) -> DataFrame:
    """The answers among usable vectors of one length."""
    usable = usable.distinct()
    copies = Window.partitionBy("embedding").orderBy("vec_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = scratch.save(usable.withColumn("place", F.row_number().over(copies)).withColumn("node", F.first("vec_id").over(copies))
                        .where(F.col("place") <= wanted + 1), "vectors")
    nodes = kept.where("place = 1").select("node", "embedding")
    vectors = scratch.save(nodes.mapInArrow(_code, "node long, code binary"), "codes")

    asked = scratch.save(usable.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
                         .join(nodes.hint("rebalance", "embedding"), "embedding").select("query_id", "node"), "queries")
    graph = neighbour_graph(vectors, scratch)
    queries = asked.select("node").distinct()
    found = search_graph(graph, vectors, queries, scratch).select("node", "other").union(queries.select("node", F.col("node").alias("other")))
    # Every copy of a node found, by exact score; one more than wanted, since a query is no answer to itself.
    scored = (found.join(kept.select(F.col("node").alias("other"), "vec_id", F.col("embedding").alias("there")), "other")
              .join(nodes, "node").select("node", "vec_id", _cosine(F.col("embedding"), F.col("there")).alias("score")))
    order = [F.desc("score"), F.col("vec_id")]
    short = scored.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy(*order))).where(F.col("place") <= wanted + 1)
    answers = asked.join(short.select("node", "vec_id", "score").hint("rebalance", "node"), "node").where("query_id <> vec_id")
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth row of the embeddings table."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))
