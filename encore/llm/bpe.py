"""BPE encoding by a priority queue of merges, and decoding, with a tokenizer's own merge table.

A pre-token starts as a doubly linked list with one symbol per byte. The queue holds the merges that
its neighbours allow, the earliest in the table first. A merge whose symbols have changed since it
was queued is stale and skipped. Ids decode to the strings of the vocabulary, one after another.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bytelevel import WordIds, load_vocabulary, pretoken_blocks, ragged, tokenizer_file
from encore.llm.tables import read_table

BLOCK_IDS = 100_000


class MergeTable:
    """The merges of a byte-level BPE: two neighbouring ids give a rank and the id they become."""

    def __init__(self, path: str):
        vocabulary = load_vocabulary(path)
        self.special = dict(sorted(vocabulary.special.items(), key=lambda t: -len(t[0])))  # the longest match counts
        self.bytes = [vocabulary.ranks[bytes([b])] for b in range(256)]
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        tokens = {i: t for t, i in vocabulary.ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        size = max(tokens) + 1
        self.lengths = np.fromiter((len(tokens.get(i, b"")) for i in range(size)), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.text = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), np.uint8)

    def encode(self, word: str) -> list[int]:
        """The ids of one pre-token."""
        if word in self.special:
            return [self.special[word]]
        symbols = [self.bytes[b] for b in word.encode()]
        size, merges = len(symbols), self.merges
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = [(*merge, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (merge := merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            _, merged, left = heapq.heappop(queue)
            right = after[left]
            if right >= size or merges.get((symbols[left], symbols[right]), (0, -1))[1] != merged:
                continue  # stale: one of the two symbols has merged with another
            symbols[left], symbols[right] = merged, -1
            after[left] = beyond = after[right]
            if beyond < size:
                before[beyond] = left
                if merge := merges.get((merged, symbols[beyond])):
                    heapq.heappush(queue, (*merge, left))
            if (previous := before[left]) >= 0 and (merge := merges.get((symbols[previous], merged))):
                heapq.heappush(queue, (*merge, previous))
        return [s for s in symbols if s >= 0]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of lists of ids laid side by side; ids outside the vocabulary add nothing."""
        known = (ids >= 0) & (ids < len(self.lengths))
        ids = np.where(known, ids, 0)
        lengths = np.where(known, self.lengths[ids], 0)
        text = self.text[ragged(self.starts[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[offsets].tolist()
        return [text[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _tables(path: str) -> tuple[MergeTable, WordIds]:
    """The merge table, and the ids of the words that this worker has met."""
    table = MergeTable(path)
    return table, WordIds(lambda new: [table.encode(w) for w in new])


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) per row of ``documents`` (doc_id, text).

    ``tokenizer`` is the path of a byte-level .json file, readable on every executor. The special
    strings of the tokenizer are one id each where a text holds them; none are added. Null texts
    count as empty ones, which have no ids. Repeated rows are each returned, an empty table gives
    an empty one, and other columns are not read.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, words = _tables(tokenizer)
        for batch in batches:
            for a, b, cut in pretoken_blocks(batch["text"], table.special):
                row = words.look_up(cut)
                count = words.count[row]
                ids = words.ids[ragged(words.first[row], count)].astype(np.int32)
                ends = np.concatenate([[0], np.cumsum(count)])[cut.offsets]
                yield pa.record_batch([batch["doc_id"].slice(a, b - a), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))],
                                      ["doc_id", "ids"])
    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the text that the ids stand for.

    Special ids become their strings. Null lists count as empty ones; null ids and ids outside the
    vocabulary add nothing; bytes that are no UTF-8 become replacement characters.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _tables(tokenizer)[0]
        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(batch["ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)])
            first = 0
            while first < len(batch):  # a bounded number of ids at a time, or one long list
                end = max(int(np.searchsorted(ends, ends[first] + BLOCK_IDS, "right")) - 1, first + 1)
                part = batch.slice(first, end - first)
                ids = part["ids"].flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                texts = table.decode(ids, ends[first:end + 1] - ends[first])
                yield pa.record_batch([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])
                first = end
    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids array<int>, decoded string")


def round_trip_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its number of tokens and SHA-256 digests of its ids and of the decoded text.

    The ids are hashed as decimal numbers joined by commas.
    """
    return decode(encode(documents, tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encoding round trip of the documents table, by default with byte_bpe_50k.json of TOKENIZER_DIR."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
