"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. What a line looks like, and what its neighbours look like, speaks for
one of the two; a weight on equal neighbours ties the labels of a text together. The marginal
probabilities of all lines, weighted by their length, make up the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read_table
from encore.llm.textblocks import SEPARATORS, Block, blocks

TRAINING_DOCUMENTS = 4_000
TRAINING_LINES = 500
FEATURES = 22
GOOD_FROM = 0.7

_UPPER, _LOWER, _DIGIT, _MARK = range(4)
_KINDS = np.full(256, 4, np.uint8)
_KINDS[33:127] = _MARK
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58] = _UPPER, _LOWER, _DIGIT
_KINDS[[ord(c) for c in ".,;:'\"()-"]] = 4


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, bytes, offsets) of the lines of some texts, blank lines left out.

    Features of a line: shares of marks, capitals and digits, of words that repeat the one before,
    and of words met earlier in the line; whether the text had the line before; how short it is.
    The same of the lines before and after it follow, zeros at the ends of a text.
    """
    starts, ends, offsets = block.lines()
    word_starts, word_ends, _ = block.words()
    first = np.searchsorted(word_starts, starts)
    count = np.searchsorted(word_starts, ends) - first
    worded = count > 0
    text_of = np.repeat(np.arange(len(block)), np.diff(offsets))[worded]
    starts, ends, first, count = starts[worded], ends[worded], first[worded], count[worded]
    offsets = np.searchsorted(text_of, np.arange(len(block) + 1))
    if not len(starts):
        return np.zeros((0, FEATURES)), starts, offsets

    def share(inside: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(inside)])
        return (sums[b] - sums[a]) / np.maximum(b - a, 1)

    kinds = _KINDS[block.data]
    marks, capitals, small, digits = (share(kinds == k, starts, ends) for k in (_MARK, _UPPER, _LOWER, _DIGIT))
    hashes = block.hashes(word_starts, word_ends)
    line_of = np.repeat(np.arange(len(starts)), count)
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (line_of[1:] == line_of[:-1])])
    order = np.lexsort((hashes, line_of))
    met = np.zeros(len(hashes), bool)
    met[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (line_of[order[1:]] == line_of[order[:-1]])
    whole = block.hashes(starts, ends)
    order = np.lexsort((np.arange(len(whole)), whole, text_of))
    known = np.zeros(len(whole), bool)
    known[order[1:]] = (whole[order[1:]] == whole[order[:-1]]) & (text_of[order[1:]] == text_of[order[:-1]])
    own = np.stack([np.minimum(marks * 8, 1), capitals / np.maximum(capitals + small, 1e-9), np.minimum(digits * 4, 1),
                    share(again, first, first + count), share(met, first, first + count), known, 1 / (1 + count)], 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (text_of[1:] == text_of[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return np.concatenate([np.ones((len(own), 1)), own, before, after], 1), ends - starts, offsets


class Field(NamedTuple):
    """Weights of the features for a good line, of equal neighbours, and the scale of the score."""

    weights: np.ndarray
    tie: float
    slope: float
    centre: float


def marginals(energies: np.ndarray, offsets: np.ndarray, tie: float) -> tuple[np.ndarray, float]:
    """The probability of every line to be good, and the expected number of equal neighbours.

    Forward-backward on the odds of good to bad, which is all that two labels need.
    """
    k, equal = float(np.exp(tie)), 0.0
    own = np.exp(np.clip(energies, -30, 30)).tolist()
    odds = own.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        for t in range(a + 1, b):
            odds[t] *= (k * odds[t - 1] + 1) / (odds[t - 1] + k)
        later = 1.0
        for t in range(b - 1, a, -1):
            ahead, behind = own[t] * later, odds[t - 1]
            odds[t] *= later
            alike = k * (behind * ahead + 1)
            equal += alike / (alike + behind + ahead)
            later = (k * ahead + 1) / (ahead + k)
        if b > a:
            odds[a] *= later
    odds = np.array(odds)
    return odds / (1 + odds), equal


def _means(good: np.ndarray, lengths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The length-weighted mean of each text's lines; NaN for a text without any."""
    total = np.concatenate([[0], np.cumsum(good * lengths)])
    size = np.concatenate([[0], np.cumsum(lengths)])
    with np.errstate(invalid="ignore"):
        return (total[offsets[1:]] - total[offsets[:-1]]) / (size[offsets[1:]] - size[offsets[:-1]])


def _ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Maximise by gradient steps scaled with their running moments (Adam)."""
    x, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for n in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x + rate * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-9)
    return x


def fit_field(features: np.ndarray, lengths: np.ndarray, offsets: np.ndarray, good: np.ndarray, steps: int = 120) -> Field:
    """Fit the field to documents marked good or bad, each line taking its document's mark.

    A logistic curve then maps the mean of the marginals to the probability of a good document.
    Without any line to learn from, every score is 0.5.
    """
    if not len(features):
        return Field(np.zeros(features.shape[1]), 0.0, 0.0, 0.0)
    marks = np.repeat(good.astype(float), np.diff(offsets))
    pairs = float(np.maximum(np.diff(offsets) - 1, 0).sum())
    share = lengths / np.maximum(np.repeat(np.diff(np.concatenate([[0], np.cumsum(lengths)])[offsets]), np.diff(offsets)), 1)

    def gradient(x: np.ndarray) -> np.ndarray:
        p, equal = marginals(features @ x[:-1], offsets, x[-1])
        return np.append(features.T @ (marks - p), pairs - equal) / len(marks) - 1e-3 * x

    x = _ascend(gradient, np.zeros(features.shape[1] + 1), steps, 0.15)
    mean = _means(marginals(features @ x[:-1], offsets, x[-1])[0], lengths, offsets)
    known = ~np.isnan(mean)
    mean, good = mean[known], good[known].astype(float)

    def curve(c: np.ndarray) -> np.ndarray:
        miss = good - 1 / (1 + np.exp(-(c[0] * mean - c[1])))
        return np.array([(miss * mean).mean(), -miss.mean()]) - 1e-4 * c

    slope, centre = _ascend(curve, np.array([4.0, 2.0]), 600, 0.1)
    return Field(x[:-1], float(x[-1]), float(slope), float(centre))


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks the quarter of the documents that no model learns from, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def train_field(documents: DataFrame, labels: DataFrame) -> Field:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of documents that are not held out.

    Takes up to ``TRAINING_DOCUMENTS`` of them, chosen by a hash of the id, and of these the ones
    of up to ``TRAINING_LINES`` lines. Only the features of their lines come to the driver.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, block in blocks(batch["text"]):
                lines, lengths, offsets = line_features(block)
                spans = [slice(x, y) for x, y in zip(offsets[:-1], offsets[1:])]
                kept = [k for k, s in enumerate(spans) if s.stop - s.start <= TRAINING_LINES]
                yield pa.record_batch([batch["good"].slice(a, b - a).take(pa.array(kept, pa.int64())),
                                       pa.array([lines[spans[k]].astype(np.float32).tobytes() for k in kept], pa.binary()),
                                       pa.array([lengths[spans[k]].astype(np.int64).tobytes() for k in kept], pa.binary())],
                                      ["good", "lines", "lengths"])

    marks = (labels.where("doc_id is not null and quality in (0, 1)").where(~held_out())
             .select("doc_id", (F.col("quality") == 1).alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(TRAINING_DOCUMENTS))
    rows = (documents.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "good")
            .mapInArrow(features, "good boolean, lines binary, lengths binary").collect())
    rows.sort(key=lambda r: (r.lines, r.good))  # the fit does not depend on the order of tasks
    lengths = [np.frombuffer(r.lengths, np.int64) for r in rows]
    lines = np.frombuffer(b"".join(r.lines for r in rows), np.float32).reshape(-1, FEATURES).astype(float)
    offsets = np.concatenate([[0], np.cumsum([len(n) for n in lengths])]).astype(np.int64)
    return fit_field(lines, np.concatenate([*lengths, np.zeros(0, np.int64)]), offsets, np.array([r.good for r in rows], bool))


def scores(texts: pa.Array, field: Field) -> np.ndarray:
    """The probability of each text to be good; a text without words counts as all bad."""
    out = [np.zeros(0)]
    for _, _, block in blocks(texts):
        lines, lengths, offsets = line_features(block)
        mean = np.nan_to_num(_means(marginals(lines @ field.weights, offsets, field.tie)[0], lengths, offsets))
        out.append(1 / (1 + np.exp(field.centre - field.slope * mean)))
    return np.concatenate(out)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): held_out, score and predicted (1 from 0.7 on).

    Nothing but the text enters a score. Null, empty and wordless texts score lowest, repeated
    rows are each returned, an empty table gives no rows. Without labels every score is 0.5, or
    that of an empty text. Other columns are not read.
    """
    field = train_field(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(scores(batch["text"], field))], ["doc_id", "score"])

    return (documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.7 or more, with all their columns."""
    field = train_field(documents, labels)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch["text"], field) >= GOOD_FROM))

    return documents.mapInArrow(good, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the documents table, learnt from the labels table."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
