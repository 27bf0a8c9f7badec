"""Centroid clustering in whole numbers, with centroids ruled out by PCA-rotated coordinates.

Rotated onto their principal axes, vectors differ mostly in the first few coordinates. Those are
stored, with the length of what the other axes hold. The distance in the stored coordinates plus the
squared difference of the lengths is never above the true distance, so most centroids are ruled out
by it; the others are compared exactly, in integers. The result does not depend on the rotation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import Scratch, read_table

SCALE = 1024
#: Components up to this size keep all squared distances within 64 bits.
LARGEST = 1 << 27
#: The share of the largest rounding error of a bound in the squared lengths that it comes from.
ROUNDING = 1e-9

_ROTATED = "vec_id long, point array<int>, lead array<double>, rest double"


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(embeddings: DataFrame, dims: int, scale: int = SCALE) -> DataFrame:
    """(vec_id, point): the vectors of ``dims`` finite components, each scaled and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where((F.size("embedding") == dims) & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point")))


def _summed(parts: DataFrame, dims: int) -> dict[int, list]:
    """The sums of arrays (key, sums) by key; there are few keys."""
    return {r[0]: list(r)[1:] for r in parts.groupBy("key").agg(*(F.sum(F.get("sums", F.lit(i))) for i in range(dims))).collect()}


class Rotation:
    """The principal axes of all vectors, the widest first."""

    def __init__(self, points: DataFrame, dims: int, leading: int):
        def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Ones as a last column make the sums and the count a last row of the products.
            total = np.zeros((dims + 1, dims + 1))
            for batch in batches:
                x = _rows(batch["point"], dims)
                if np.abs(x).max(initial=0) >= LARGEST:
                    raise ValueError(f"a scaled component is beyond {LARGEST}")
                x = np.hstack([x, np.ones((len(x), 1))])
                total += x.T @ x
            yield pa.record_batch([pa.array(np.arange(dims + 1)), pa.array(total.tolist(), pa.list_(pa.float64()))], ["key", "sums"])

        held = _summed(points.mapInArrow(moments, "key long, sums array<double>"), dims + 1)
        products = np.array([held.get(i, [0.0] * (dims + 1)) for i in range(dims + 1)])
        count = max(products[dims, dims], 1)
        self.mean = products[dims, :dims] / count
        axes = np.linalg.eigh(products[:dims, :dims] / count - np.outer(self.mean, self.mean))[1]
        self.axes, self.leading = axes[:, ::-1].copy(), leading

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading coordinates of each point, and the length of its others."""
        turned = (points - self.mean) @ self.axes
        return turned[:, :self.leading], np.sqrt((turned[:, self.leading:] ** 2).sum(axis=1))


def nearest(points: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid (the smaller number among equals) and its squared distance."""
    own_lead, own_rest = rotation(centroids)
    bounds = np.stack([((lead - a) ** 2).sum(axis=1) + (rest - b) ** 2 for a, b in zip(own_lead, own_rest)], 1)
    lengths = (lead**2).sum(axis=1) + rest**2 + (rotation.mean**2).sum()
    slack = ROUNDING * (lengths[:, None] + (own_lead**2).sum(axis=1) + own_rest**2 + 1)

    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    likeliest = bounds.argmin(axis=1)

    def compare(chosen: np.ndarray) -> None:
        for k, centroid in enumerate(centroids):
            rows = np.flatnonzero(chosen[:, k])
            apart = points[rows].astype(np.int64) - centroid
            distances[rows, k] = np.einsum("ij,ij->i", apart, apart)

    first = likeliest[:, None] == np.arange(len(centroids))
    compare(first)
    compare(~first & (bounds - slack <= distances.min(axis=1)[:, None]))
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(points)), cluster]


def cluster(embeddings: DataFrame, clusters: int = 8, dims: int = 64, rounds: int = 10, seed: int = 3, leading: int = 16) -> tuple[DataFrame, DataFrame]:
    """The vectors (vec_id, cluster, distance) and the centroids (cluster, centroid, size, inertia).

    ``embeddings`` has vec_id and embedding; only vectors of exactly ``dims`` components take part,
    none of them null, NaN or infinite. Components become floor(1024 * x). The first centroids are
    the vectors whose text ``seed:vec_id`` has the smallest SHA-256, in that order. Each round
    assigns every vector to its nearest centroid by squared distance, the smaller number among
    equals, then moves each centroid to the rounded-down mean of its vectors; one without vectors
    stays. Fewer vectors than clusters give as many centroids as there are vectors; an empty table
    gives two empty ones. Repeated rows are vectors of their own; rows without a vec_id take part
    and come last among the first centroids. Other columns are not read.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "centroids")
    points = scratch.save(whole_vectors(embeddings, dims), "points")
    chosen = points.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256).asc_nulls_last(), "point")
    centroids = np.array([r["point"] for r in chosen.limit(clusters).collect()], np.int64).reshape(-1, dims)
    rotation = Rotation(points, dims, min(leading, dims))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotation(_rows(batch["point"], dims))
            lead = pa.ListArray.from_arrays(pa.array(np.arange(0, lead.size + 1, lead.shape[1], np.int32)), pa.array(lead.ravel()))
            yield pa.record_batch([batch["vec_id"], batch["point"], lead, pa.array(rest)], ["vec_id", "point", "lead", "rest"])

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        held = _rows(batch["point"], dims)
        return held, *nearest(held, _rows(batch["lead"], rotation.leading), batch["rest"].to_numpy(), centroids, rotation)

    rotated = scratch.save(points.mapInArrow(turn, _ROTATED), "rotated")
    for _ in range(rounds if len(centroids) else 0):
        def add(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), dims + 1), np.int64)
            for batch in batches:
                held, own, _ = assign(batch, centroids)
                for k in np.unique(own):
                    sums[k] += np.append(held[own == k].sum(axis=0, dtype=np.int64), (own == k).sum())
            yield pa.record_batch([pa.array(np.arange(len(sums))), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["key", "sums"])

        before, centroids = centroids, centroids.copy()
        for k, (*sums, size) in _summed(rotated.mapInArrow(add, "key long, sums array<long>"), dims + 1).items():
            if size:
                centroids[k] = [s // size for s in sums]
        if np.array_equal(before, centroids):
            break  # later rounds would not change anything either

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, own, distance = assign(batch, centroids)
            yield pa.record_batch([batch["vec_id"], pa.array(own.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = scratch.save(rotated.mapInArrow(label, "vec_id long, cluster int, distance long"), "assigned")
    table = spark.createDataFrame([(k, c.tolist()) for k, c in enumerate(centroids)], "cluster int, centroid array<long>")
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    return assigned, (table.join(sizes, "cluster", "left")
                      .select("cluster", "centroid", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("inertia", F.lit(0)).alias("inertia")))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table in eight clusters, with each cluster's inertia and centroid digest."""
    assigned, centroids = cluster(read_table(spark, data_dir, "embeddings"))
    # One row per cluster, whatever the number of vectors.
    held = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"),
                            F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"))
    held = held.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return (assigned.join(F.broadcast(held), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
