"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens are tokens of the vocabulary themselves. A minimal perfect hash over the whole
vocabulary finds those for a block of texts at once. The others are merged from their bytes: a
heap holds the mergeable neighbours of a linked list of symbols, lowest rank first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bytelevel import HeldWords, Pretokens, WordIds, load_vocabulary, pretoken_blocks, ragged, tokenizer_file
from encore.llm.tables import read_table
from encore.llm.textblocks import mix, span_hashes

_STRIDE = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Gives each of n distinct 64-bit keys a slot of its own among n.

    Keys fall into buckets; each bucket stores the first displacement that sends all its keys to
    free slots, the fullest bucket choosing first. Buckets of one key take a free slot directly.
    """

    def __init__(self, keys: np.ndarray):
        self.size = np.uint64(max(len(keys), 1))
        self.buckets = np.uint64(len(keys) // 4 + 1)
        self.shift = np.zeros(int(self.buckets), np.int64)
        bucket = (keys % self.buckets).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(keys) else []
        free = np.ones(int(self.size), bool)
        tries = np.arange(1, 65, dtype=np.uint64)[:, None]
        single = [g for g in groups if len(g) == 1]
        for group in sorted((g for g in groups if len(g) > 1), key=len, reverse=True):
            start = np.uint64(0)
            while True:
                slots = self._displaced(keys[group], tries + start)
                good = free[slots].all(axis=1)
                good[good] = [len(set(row)) == len(group) for row in slots[good].tolist()]
                if good.any():
                    first = int(good.argmax())
                    break
                start += np.uint64(len(tries))
            self.shift[bucket[group[0]]] = int(start) + first + 1
            free[slots[first]] = False
        for group, slot in zip(single, np.flatnonzero(free)):
            self.shift[bucket[group[0]]] = -slot - 1

    def _displaced(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mix(keys + shift * _STRIDE) % self.size).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key outside the set gets the slot of some other."""
        shift = self.shift[(keys % self.buckets).astype(np.int64)]
        return np.where(shift < 0, -shift - 1, self._displaced(keys, np.maximum(shift, 0).astype(np.uint64)))


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one pre-token, by a heap of merges over a linked list of its bytes.

    Symbols are known by their first byte. ``pair`` holds the rank at which each would merge with
    the next (-1: never); a merge from the heap is stale once its rank is no longer that one.
    """
    size, rank_of = len(word), ranks.get
    following, previous = list(range(1, size + 2)), list(range(-1, size))
    pair = [rank_of(word[i:i + 2], -1) for i in range(size - 1)] + [-1]
    heap = [rank * size + i for i, rank in enumerate(pair) if rank >= 0]
    heapq.heapify(heap)
    while heap:
        rank, i = divmod(heapq.heappop(heap), size)
        if pair[i] != rank:
            continue
        merged = following[i]
        pair[merged] = -1
        following[i] = end = following[merged]
        previous[end] = i
        pair[i] = rank = rank_of(word[i:following[end]], -1) if end < size else -1
        if rank >= 0:
            heapq.heappush(heap, rank * size + i)
        before = previous[i]
        if before >= 0:
            pair[before] = rank = rank_of(word[before:end], -1)
            if rank >= 0:
                heapq.heappush(heap, rank * size + before)
    ids, i = [], 0
    while i < size:
        ids.append(ranks[word[i:following[i]]])
        i = following[i]
    return ids


class WholeWords:
    """The tokens that are text by themselves, in the slots of a perfect hash."""

    def __init__(self, ranks: dict[bytes, int]):
        texts, ids = [], []
        for token, rank in ranks.items():
            try:
                texts.append(token.decode())
                ids.append(rank)
            except UnicodeDecodeError:
                pass  # part of a character, so never a whole pre-token
        tokens = HeldWords()
        tokens.add(texts)
        keys = span_hashes(tokens.points, tokens.starts, tokens.starts + tokens.sizes)
        self.slot, self.tokens = PerfectHash(keys), tokens
        place = self.slot(keys)
        self.keys, self.ids, self.row = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64)
        self.keys[place], self.ids[place], self.row[place] = keys, ids, np.arange(len(keys))

    def __call__(self, cut: Pretokens, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pre-token, whether it is a token, and its slot."""
        slot = self.slot(hashes)
        hit = self.keys[slot] == hashes
        at = np.flatnonzero(hit)
        hit[at] = self.tokens.equal(self.row[slot[at]], cut.points, cut.starts[at], cut.ends[at])
        return hit, slot


@lru_cache(maxsize=2)
def _tiers(path: str) -> tuple[WholeWords, WordIds]:
    ranks = load_vocabulary(path).ranks
    return WholeWords(ranks), WordIds(lambda new: [merge_word(w.encode(), ranks) for w in new])


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) per row of ``documents`` (doc_id, text), without special tokens.

    ``tokenizer`` is the path of a byte-level .tiktoken or .json file, readable on every executor.
    Special strings in a text are ordinary text. Null and empty texts have no ids; repeated rows
    are each returned, other columns are not read.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, merged = _tiers(tokenizer)
        for batch in batches:
            for a, b, cut in pretoken_blocks(batch["text"]):
                hashes = cut.hashes()
                hit, slot = whole(cut, hashes)
                missed = np.flatnonzero(~hit)
                first, count = slot, np.ones(len(hashes), np.int64)
                row = merged.look_up(cut, hashes, missed)
                first[missed], count[missed] = merged.first[row] + len(whole.ids), merged.count[row]
                ids = np.concatenate([whole.ids, merged.ids])[ragged(first, count)]
                ends = np.concatenate([[0], np.cumsum(count)])[cut.offsets]
                yield pa.record_batch([batch["doc_id"].slice(a, b - a),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))],
                                      ["doc_id", "ids"])
    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for.

    Null ids give empty bytes; an id outside the vocabulary is an error.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in load_vocabulary(tokenizer).ranks.items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, ids or ())) for ids in (x.as_py() for x in batch["ids"])]
            yield pa.record_batch([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])
    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids array<int>, decoded binary")


def round_trip_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its number of tokens and SHA-256 digests of its ids and of the decoded text.

    The ids are hashed as decimal numbers joined by commas.
    """
    return decode(encode(documents, tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encoding round trip of the documents table, by default with byte_bpe_multi_50k.tiktoken of TOKENIZER_DIR."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
