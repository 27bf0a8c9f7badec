"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are compared as sets of word shingles. Banded MinHash signatures bring candidates into
buckets; their signatures are then compared a batch at a time, and a pair is dropped as soon as the
posterior probability that it is similar enough falls under the accepted miss probability. What
survives is verified on the full sets, so a reported link is always exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.tables import Scratch, read_table
from encore.llm.textblocks import blocks, mix, multipliers, window_hashes

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, BAND_ROWS = 20, 4
SIGNATURE = 240
BATCH = 40
MISS_PROBABILITY = 1e-5
#: Members of a bucket that are compared at once, and how many of them join each such block.
BLOCK, ANCHORS = 1024, 32
#: About as many shingles are held at once where full sets are compared (8 bytes each).
BLOCK_SHINGLES = 1 << 21

_SEED = 20_177


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; A-Z are lowered, a short text is one shingle."""
    for _, _, block in blocks(texts):
        block = block.lowered()
        starts, ends, offsets = block.words()
        hashes = block.hashes(starts, ends)
        for i in range(len(block)):
            words = hashes[offsets[i]:offsets[i + 1]]
            yield np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def signature(shingles: np.ndarray, count: int = SIGNATURE) -> np.ndarray:
    """``count`` minima of 32-bit hash functions over a set that is not empty."""
    factors, offsets = multipliers(count, _SEED)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 4096):  # bounds the working table for very long texts
        np.minimum(least, (factors * values[k:k + 4096] + offsets).min(axis=1), out=least)
    return least


def _band_keys(minima: np.ndarray) -> np.ndarray:
    """A 64-bit bucket key for each band, different for equal rows of different bands."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in minima[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64))
    return key.view(np.int64)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys, signatures = [], [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            if len(shingles):
                minima = signature(shingles)
                digests.append(hashlib.md5(shingles.tobytes()).digest())
                keys.append(_band_keys(minima))
                signatures.append(minima.astype(np.uint8).tobytes())
            else:
                digests.append(None)
                keys.append(None)
                signatures.append(None)
        yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()),
                               pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                               pa.array(signatures, pa.binary())],
                              ["doc_id", "text_hash", "n_shingles", "digest", "buckets", "signature"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch["text"])]
        yield pa.record_batch([pa.array([hashlib.md5(s).digest() for s in sets], pa.binary()),
                               pa.array(sets, pa.binary())], ["digest", "shingles"])


@lru_cache(maxsize=8)
def least_matches(batch: int, batches: int, percent: int, miss: float) -> tuple[int, ...]:
    """For each number of batches compared, the fewest equal minima that keep a pair.

    With m of n minima equal and every similarity equally likely beforehand, the similarity has a
    Beta(m + 1, n - m + 1) posterior. Its tail above t is the chance of at most m successes in
    n + 1 trials at probability t.
    """
    t, out = percent / 100, []
    for n in range(batch, batch * batches + 1, batch):
        tail, m = 0.0, 0
        while True:
            tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if tail >= miss:
                break
            m += 1
        out.append(m)
    return tuple(out)


def _alike(signatures: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Equal minima of each signature with one other, or -1 once the posterior rules a pair out."""
    alive, out = np.arange(len(signatures)), np.full(len(signatures), -1)
    equal = np.zeros(len(signatures), np.int64)
    for k, least in enumerate(least_matches(BATCH, SIGNATURE // BATCH, PERCENT, MISS_PROBABILITY)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal = equal + (signatures[alive, part] == one[part]).sum(axis=1)
        alive, equal = alive[equal >= least], equal[equal >= least]
    out[alive] = equal
    return out


def _likeliest_links(signatures: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the pairs that may be similar enough, by the most equal minima."""
    n = len(signatures)
    best, other, outside, links = np.full(n, -1), np.zeros(n, np.int64), np.ones(n, bool), []
    now = 0
    for _ in range(n - 1):
        outside[now] = False
        equal = _alike(signatures, signatures[now])
        better = (equal > best) & outside
        best[better], other[better] = equal[better], now
        now = int(np.where(outside, best, -2).argmax())
        if best[now] >= 0:
            links.append((int(other[now]), now))
    return links


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The likeliest links of each bucket, from rows sorted by bucket: about one per member.

    Where a bucket may go on elsewhere, each member is paired with itself too, so none is lost.
    """
    for batch in batches:
        bucket, digest, signatures = batch["bucket"].to_numpy(), batch["digest"].to_pylist(), _matrix(batch["signature"])
        borders = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        links = []
        for first, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if first == 0 or end == len(bucket) or end - first > BLOCK:
                links += [(d, d) for d in digest[first:end]]
            for start in range(first, end, BLOCK):
                rows = np.arange(start, min(start + BLOCK, end))
                if start > first:
                    rows = np.concatenate([np.arange(first, first + ANCHORS), rows])
                links += [(digest[rows[a]], digest[rows[b]]) for a, b in _likeliest_links(signatures[rows])]
        yield pa.record_batch([pa.array([min(x) for x in links], pa.binary()), pa.array([max(x) for x in links], pa.binary())], ["a", "b"])


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    if len(x) > len(y):
        x, y = y, x
    if 100 * len(x) < PERCENT * len(y):
        return False
    common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return 100 * common >= PERCENT * (len(x) + len(y) - common)


def _calls(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The members of each block with some of its callers at a time, and the parts of both as numbers.

    Rows come sorted by bucket, block and whether they call. Only the members of a block are held.
    """
    key, members = None, []
    for batch in batches:
        bucket, block, calls = (batch[c].to_numpy(zero_copy_only=False) for c in ("bucket", "block", "calls"))
        changes = np.flatnonzero((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1]) | (calls[1:] != calls[:-1])) + 1
        for start, end in zip([0, *changes.tolist()], [*changes.tolist(), len(batch)]):
            if key != (bucket[start], block[start]):
                key, members = (bucket[start], block[start]), []
            rows = batch.slice(start, end - start)
            if not calls[start]:
                members.append(rows)
            elif members:
                held = pa.Table.from_batches(members)
                parts = pa.chunked_array([*held["part"].chunks, rows["part"]]).combine_chunks().dictionary_encode().indices.to_numpy()
                yield held, rows, parts[:len(held)].copy(), parts[len(held):].copy()


def _maybe_linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each bucket that may be similar enough to one of another part, by signature."""
    for members, callers, part, own in _calls(batches):
        signatures, met, meets = _matrix(members["signature"]), np.zeros(len(members), bool), np.zeros(len(callers), bool)
        for i, one in enumerate(_matrix(callers["signature"])):
            others = np.flatnonzero(part != own[i])
            near = others[_alike(signatures[others], one) >= 0]
            met[near], meets[i] = True, len(near) > 0
        for rows, kept in ((members.combine_chunks().to_batches()[0], met), (callers, meets)):
            if kept.any():
                yield rows.select(["bucket", "digest"]).filter(pa.array(kept))


def _between_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links between callers and members of other parts, from all pairs that may have one.

    Parts that a link joins are one from then on.
    """
    for members, callers, part, own in _calls(batches):
        signatures, digest = _matrix(members["signature"]), members["digest"]
        sets = [np.frombuffer(x, np.uint64) for x in members["shingles"].to_pylist()]
        links = []
        for i, one in enumerate(_matrix(callers["signature"])):
            mine = np.frombuffer(callers["shingles"][i].as_buffer(), np.uint64)
            equal = np.where(part != own[i], _alike(signatures, one), -1)
            for j in np.argsort(-equal, kind="stable")[:int((equal >= 0).sum())].tolist():
                if part[j] != own[i] and _similar(mine, sets[j]):
                    links.append((callers["digest"][i].as_py(), digest[j].as_py()))
                    joined = part[j]
                    part[part == joined], own[own == joined] = own[i], own[i]
        if links:
            yield pa.record_batch([pa.array(side, pa.binary()) for side in zip(*links)], ["a", "b"])


def _by_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        kept = [_similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))
                for a, b in zip(batch["set_a"], batch["set_b"])]
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _in_blocks(shared: DataFrame) -> DataFrame:
    """The members by bucket, where one of more than ``BLOCK`` is dealt out in blocks.

    Any other bucket is whole in one task: unlike a rebalanced table, this one is never cut again.
    """
    blocks = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("bucket", "digest"), blocks)
    anchor = (blocks > 1) & (F.pmod(F.xxhash64("digest"), "count") < ANCHORS)
    block = F.explode(F.when(anchor, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(own)))
    return shared.withColumn("block", block).repartition("bucket", "block").sortWithinPartitions("bucket", "block")


def _split_buckets(placed: DataFrame) -> DataFrame:
    """The members of buckets in several parts, with their bucket's largest part and number of blocks."""
    parts = placed.groupBy("bucket", "part").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.sum("size") / BLOCK, F.sum("shingles") / BLOCK_SHINGLES))
    split = (parts.groupBy("bucket").agg(F.max_by("part", F.struct("size", "part")).alias("largest"), blocks.alias("blocks"), F.count("*").alias("parts"))
             .where("parts > 1").drop("parts"))
    return placed.drop("n_shingles").join(split.hint("rebalance"), "bucket")


def _with_callers(apart: DataFrame) -> DataFrame:
    """Each member in a block of its bucket; those outside the largest part also call on every block."""
    def place(block: Column, calls: bool) -> Column:
        return F.struct(block.alias("block"), F.lit(calls).alias("calls"))
    home = F.array(place(F.pmod(F.xxhash64("bucket", "digest"), "blocks"), False))
    calls = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda block: place(block, True))
    places = F.when(F.col("part") == F.col("largest"), home).otherwise(F.concat(home, calls))
    return (apart.withColumn("place", F.explode(places)).select("*", "place.*").drop("place", "largest", "blocks")
            .repartition("bucket", "block").sortWithinPartitions("bucket", "block", "calls"))


def _grouped(documents: DataFrame) -> DataFrame:
    """What ``near_duplicates`` returns, with each row's ``text_hash``."""
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prints = scratch.save(texts.mapInArrow(
        _fingerprints, "doc_id long, text_hash long, n_shingles long, digest binary, buckets array<long>, signature binary"), "prints")
    worded = prints.where("digest is not null")
    vertices = worded.groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash")).alias("origin"), F.first("buckets").alias("buckets"))
    members = vertices.select("digest", "origin", F.explode("buckets").alias("bucket"))
    crowded = members.groupBy("bucket").count().where("count > 1").hint("rebalance")
    shared = scratch.save(members.join(crowded, "bucket"), "shared")
    # Copies are dropped where they lie before any two meet, so a text of very many copies is no one task's.
    signatures = worded.select("digest", "signature", "n_shingles").dropDuplicates(["digest"]).join(shared.select("digest").distinct(), "digest", "left_semi")
    shared = scratch.save(shared.join(signatures.hint("rebalance"), "digest"), "signed")

    near = _in_blocks(shared).select("bucket", "digest", "signature").mapInArrow(_propose, "a binary, b binary")
    # A link may lie between two blocks of a bucket, so each member there is paired with itself too.
    parted = shared.where(F.col("count") > BLOCK).select(F.col("digest").alias("a"), F.col("digest").alias("b"))
    pairs = scratch.save(near.union(parted).distinct(), "pairs")
    # Whoever may have a link is in one of the pairs, so no other set is needed.
    likely = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
    origins = (shared.join(likely, "digest", "left_semi").select("origin.*").distinct()
               .withColumnsRenamed({"doc_id": "o_id", "text_hash": "o_hash"}))
    # The ids grow with the corpus, so they are merged with the texts at every size.
    sets = texts.join(origins.hint("merge"), F.col("doc_id").eqNullSafe(F.col("o_id")) & (F.col("text_hash") == F.col("o_hash")), "left_semi")
    sets = scratch.save(sets.select("text").mapInArrow(_full_sets, "digest binary, shingles binary").dropDuplicates(["digest"]), "sets")
    both = (pairs.join(sets.select(F.col("digest").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("digest").alias("b"), F.col("shingles").alias("set_b")), "b"))
    links = scratch.save(both.select("a", "b", "set_a", "set_b").mapInArrow(_by_sets, "a binary, b binary"), "links")

    groups = connected_components(links, scratch)
    placed = (shared.join(likely, "digest", "left_semi").join(groups, F.col("digest") == F.col("node"), "left")
              .select("bucket", "digest", "signature", "n_shingles", F.coalesce("component", "digest").alias("part")))
    apart = scratch.save(_split_buckets(placed), "apart")
    maybe = _with_callers(apart).mapInArrow(_maybe_linked, "bucket long, digest binary").distinct()
    near = apart.join(maybe, ["bucket", "digest"], "left_semi").join(sets, "digest")
    more = _with_callers(near).mapInArrow(_between_parts, "a binary, b binary")
    groups = scratch.save(connected_components(scratch.save(links.union(more), "all-links"), scratch), "groups")

    rooted = (worded.select("doc_id", "text_hash", "n_shingles", "digest").join(groups, F.col("digest") == F.col("node"), "left")
              .select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "digest").alias("root")))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")).hint("rebalance")
    alone = prints.where("digest is null").select("doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"))
    return (rooted.join(least, "root").select("doc_id", "text_hash", "n_shingles", "component_id").union(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_shingles, component_id, kept.

    Two documents are linked when their shingle sets share at least 75 % of their union;
    ``component_id`` is the least doc_id reachable over links, ``kept`` marks the document that
    carries it. Null or wordless texts have no shingles and link with nothing. Repeated rows are
    each returned, an empty table gives no rows. Rows without a doc_id take part in links but lend
    their group no id. Other columns of the input are not read.

    Equal sets are one vertex, so exact copies cost nothing further. Within a bucket the likeliest
    links are verified first, about one per member, which joins most groups of near copies. Only
    buckets that this leaves in several parts have their other likely pairs compared, a block of
    bounded size at a time: first by signature, then by the sets of those that may have a link.
    """
    return _grouped(documents).drop("text_hash")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one left of each group of near duplicates, all columns kept.

    The one with the least doc_id stays; rows that repeat a doc_id and its text collapse to one.
    Of a group in which no document has an id, one of each text stays. An empty table gives an
    empty one.
    """
    key = next(name for name in ("row_key" + "_" * k for k in range(len(documents.columns) + 1)) if name not in documents.columns)
    # The key is a struct, which is never null. Repeated rows lie in one task after the join, so
    # whole texts are shuffled once.
    kept = _grouped(documents).where("kept").select(F.struct("doc_id", "text_hash").alias(key)).distinct()
    keyed = documents.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key, "text"]).drop(key)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
