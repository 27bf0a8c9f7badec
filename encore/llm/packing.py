"""Packing tokenised documents into training sequences by non-negative least squares.

Only the histogram of piece lengths matters for packing, and it has at most one bin per token of
the window. So the plan is made from the histogram alone: combinations of up to three lengths that
fill the window exactly, their repeat counts by non-negative least squares, rounded; what the
rounding leaves is packed greedily. Spark then numbers the pieces of each length and looks up each
number's place in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.bytelevel import PATTERN, WordIds, load_vocabulary, pretoken_blocks, ragged, tokenizer_file
from encore.llm.tables import Scratch, read_table

WINDOW = 2048
END_ID = 1
ROWS_PER_NUMBERING = 50_000

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pieces(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into full windows and a remainder.

    With ``keep_ids`` the ids themselves are returned as well. Null texts count as empty ones, of
    the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(tokenizer)
        merge = tiktoken.Encoding("pretokens", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}).encode_ordinary
        special = vocabulary.special
        words = WordIds(lambda new: [[special[w]] if w in special else merge(w) for w in new])
        for batch in batches:
            for a, b, cut in pretoken_blocks(batch["text"], special):
                row = words.look_up(cut)
                count = words.count[row]
                ids = words.ids[ragged(words.first[row], count)]
                ends = np.concatenate([[0], np.cumsum(count)])[cut.offsets]
                out = []
                for doc, start, end in zip(batch["doc_id"].slice(a, b - a).to_pylist(), ends[:-1], ends[1:]):
                    own = np.append(ids[start:end], np.uint32(end_id)).astype("<u4")
                    for k in range(0, len(own), window):
                        piece = own[k:k + window]
                        out.append((doc, k, len(piece), zlib.crc32(piece), len(own), *([piece] if keep_ids else [])))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
                kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * keep_ids
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
    return documents.select("doc_id", "text").mapInArrow(cut, _PIECES + ", ids array<int>" * keep_ids)


def _combinations(present: np.ndarray, window: int) -> np.ndarray:
    """Up to three lengths (0 for none) that add up to the window; shallow ones first."""
    held = np.zeros(window + 1, bool)
    held[present] = True
    held[0] = True
    rows = []
    small = present[:: max(1, len(present) // 96)]
    for third in [0, *small.tolist()]:
        first = np.arange(1, window + 1)
        second = window - third - first
        good = (second >= 0) & (second <= first)
        first, second = first[good], second[good]
        good = held[first] & held[second] & ((third == 0) | (second > 0))
        rows.append(np.stack([first[good], second[good], np.full(good.sum(), third)], 1))
    return np.concatenate(rows)


def repeat_counts(lengths: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts x of length combinations that minimise |A x - histogram|.

    A counts how often a combination uses a length. Multiplicative steps keep x from going below 0.
    """
    size, used = len(histogram), lengths > 0
    gather = lambda per_length: np.where(used, per_length[lengths], 0).sum(axis=1)
    spread = lambda x: np.bincount(lengths[used], np.broadcast_to(x[:, None], lengths.shape)[used], size)
    target, x = gather(histogram), np.ones(len(lengths))
    for _ in range(steps):
        x *= target / np.maximum(gather(spread(x)), 1e-12)
    return x


def plan(histogram: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first, end, sequence, offset).

    The pieces numbered first to end - 1 of a length go to sequence, sequence + 1, ... at the
    offset. ``histogram[n]`` is the number of pieces of length n.
    """
    left, rows, sequence = histogram.astype(np.int64).copy(), [], 0
    taken = np.zeros_like(left)

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], taken[n] + times, sequence, offset))
            taken[n] += times
            left[n] -= times
            offset += n
        sequence += times

    if left[window]:
        place([window], int(left[window]))
    present = np.flatnonzero(left)
    lengths = _combinations(present, window) if len(present) else np.zeros((0, 3), np.int64)
    if len(lengths):
        counts = np.rint(repeat_counts(lengths, left.astype(float))).astype(np.int64)
        for k in np.argsort(-counts, kind="stable"):
            if counts[k] < 1:
                break
            own = [int(n) for n in lengths[k] if n]
            times = min(int(counts[k]), *(int(left[n]) // own.count(n) for n in own))
            if times > 0:
                place(own, times)
    while left.any():
        own, room = [], window
        rest = left.copy()
        while room and len(fits := np.flatnonzero(rest[:room + 1])):
            n = int(fits[-1])
            exact = fits[rest[room - fits] > (fits * 2 == room)]  # a pair that fills the room
            n = int(exact[-1]) if len(exact) and room < window else n
            own.append(n)
            rest[n] -= 1
            room -= n
        place(own, min(int(left[n]) // own.count(n) for n in own))
    return np.array(rows, np.int64).reshape(-1, 5)


def pack(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    Every document's ids, followed by ``end_id``, lie in its pieces once and in order. A sequence
    holds at most ``window`` ids, its pieces without gaps from offset 0. ``ids_crc32`` is the CRC
    of the piece's ids as little-endian unsigned 32-bit numbers. Null texts count as empty ones;
    repeated rows are packed each; an empty table gives no pieces. Other columns are not read.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    cut = scratch.save(pieces(documents, tokenizer, window, end_id, keep_ids), "pieces")
    counted = cut.groupBy("length").count().collect()  # at most one row per length up to the window
    histogram = np.zeros(window + 1, np.int64)
    for length, count in counted:
        histogram[length] = count
    places = plan(histogram, window)
    by_length = defaultdict(list)
    for length, first, end, sequence, offset in places.tolist():
        by_length[length].append((first, end, sequence, offset))
    # Number the pieces of each length in shares of bounded size, so a common length is no one task's.
    shares = int(histogram.max()) // ROWS_PER_NUMBERING + 1
    cut = cut.withColumn("share", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shares)))
    sizes = cut.groupBy("length", "share").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "share", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32")
    numbered = (cut.withColumn("number", F.row_number().over(own) - 1).join(sizes, ["length", "share"])
                .withColumn("number", F.col("number") + F.col("before")).drop("share", "before"))
    # The plan has a row per length at most, so it can be broadcast whatever the corpus.
    table = cut.sparkSession.createDataFrame(
        list(by_length.items()), "length long, places array<struct<head: long, tail: long, sequence: long, offset: long>>")
    place = F.get(F.filter("places", lambda p: (p["head"] <= F.col("number")) & (F.col("number") < p["tail"])), F.lit(0))
    return (numbered.join(F.broadcast(table), "length").withColumn("place", place)
            .select(*(f for f in cut.columns if f != "share"), (F.col("place.sequence") + F.col("number") - F.col("place.head")).alias("sequence_id"),
                    F.col("place.offset").alias("offset")))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The documents table packed into windows of 2048 ids, by default with byte_bpe_50k.json of TOKENIZER_DIR."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
