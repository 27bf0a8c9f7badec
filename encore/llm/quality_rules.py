"""Quality rules whose cutoffs keep the loss of good documents within a guaranteed bound.

A rule rejects a document when one of its statistics exceeds a cutoff. Labelled documents, which
played no part in choosing the rules, test the cutoffs one after another from the loosest on: each
must show, by an exact binomial test, that it rejects few enough of a stratum's good documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import Scratch, read_table
from encore.llm.textblocks import SEPARATORS, Block, blocks, mix, window_hashes

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: At most this share of a stratum's good documents may be rejected, all rules together, ...
FALSE_REJECTION = 0.05
#: ... and the chance that any guarantee of any stratum is wrong.
ERROR = 0.05
#: So many bad documents must go for each good one lost, and for a cutoff to be worth having.
GOOD_WEIGHT = 10

#: Each rule's statistic: hundred times the first count by the second, whole numbers.
RULES = {"symbols per word": ("n_symbols", "n_words"), "repeated words": ("n_repeat_words", "n_words"),
         "repeated lines": ("n_dup_lines", "n_words"), "letters per word": ("word_chars", "n_words")}
_TOP = 2_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def _repeated(text_of: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur in their text again, and which of these are not the first."""
    keys = mix(hashes + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, back, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return count[back] > 1, later


def text_counts(block: Block) -> np.ndarray:
    """For each text the five ``COUNTS``, as rows of whole numbers."""
    inside = ~SEPARATORS[block.data]
    starts, ends, offsets = block.runs(inside)
    texts = np.arange(len(block))

    def total(marks: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[borders])

    covered = np.zeros(len(starts) + 1, np.int64)
    windows = window_hashes(block.hashes(starts, ends), WINDOW_WORDS)
    text_of = np.repeat(texts, np.diff(offsets))
    own = np.flatnonzero(text_of[:len(windows)] == text_of[WINDOW_WORDS - 1:]) if len(windows) else np.zeros(0, np.int64)
    again = own[_repeated(text_of[own], windows[own])[0]]
    covered[again] += 1
    covered[again + WINDOW_WORDS] -= 1

    line_starts, line_ends, line_offsets = block.lines()
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    _, later = _repeated(np.repeat(texts, np.diff(line_offsets)), block.hashes(line_starts, line_ends))
    return np.stack([np.diff(offsets), total(inside & (block.data & 0xC0 != 0x80), block.offsets),
                     total(_SYMBOLS[block.data], block.offsets), total(worded & later, line_offsets),
                     total(np.cumsum(covered)[:-1] > 0, offsets)], 1).astype(np.int64)


def _all_counts(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(text_counts(b) for _, _, b in blocks(texts))])


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too few words, or too many of them in repeated passages."""
    words, repeated = counts[:, 0], counts[:, 4]
    return (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)


def statistics(counts: np.ndarray) -> np.ndarray:
    """The statistic of every rule, one column each; what exceeds all cutoffs counts alike."""
    column = {name: counts[:, k] for k, name in enumerate(COUNTS)}
    return np.stack([np.minimum(100 * column[a] // np.maximum(column[b], 1), _TOP) for a, b in RULES.values()], 1)


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) of a binomial X with n trials at probability p."""
    if k >= n:
        return 1.0
    if k > n * p:  # sum the shorter tail
        return 1.0 - chance_of_at_most(n - k - 1, n, 1 - p)
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log(1 - p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k / (n - k + 1) * (1 - p) / p
        k -= 1
    return total


def select_cutoffs(tally: Iterable[tuple[str | None, int, int, bool, int]], strata: int,
                   risk: float = FALSE_REJECTION, error: float = ERROR) -> dict[str | None, list[int]]:
    """Per stratum the cutoff of every rule, from rows (stratum, rule, statistic, good, documents).

    A cutoff holds when so few good documents above it would be unlikely, had it a false-rejection
    rate above ``risk`` divided by the rules. ``error`` is divided by strata and rules; the cutoffs
    of one rule are tested in a fixed order up to the first that fails, which needs no further
    correction. Of those that hold, the one that gains most is taken, the loosest among equals.
    Strata with too few labels for any proof keep all their documents.
    """
    held = defaultdict(lambda: ([], []))
    for stratum, rule, value, good, documents in tally:
        held[stratum, rule][good].append((value, documents))
    level, share = error / max(strata * len(RULES), 1), risk / len(RULES)
    out = defaultdict(lambda: [_TOP] * len(RULES))
    for (stratum, rule), (bad, good) in held.items():
        lost = caught = 0
        best = GOOD_WEIGHT
        total = sum(n for _, n in good)
        above = sorted([(v, n, 0) for v, n in good] + [(v, 0, n) for v, n in bad], reverse=True)
        for i, (value, good_ones, bad_ones) in enumerate(above):
            lost, caught = lost + good_ones, caught + bad_ones
            if i + 1 < len(above) and above[i + 1][0] == value or not value:
                continue
            if chance_of_at_most(lost, total, share) > level:
                break
            if caught - GOOD_WEIGHT * lost > best:
                best = caught - GOOD_WEIGHT * lost
                out[stratum][rule] = value - 1
    return dict(out)


def measure(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per row of ``documents``: doc_id, stratum, the ``COUNTS`` of the text and base_failed."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _all_counts(batch["text"])
            yield pa.record_batch([batch["doc_id"], batch["stratum"], *map(pa.array, counts.T.copy()), pa.array(base_failed(counts))],
                                  ["doc_id", "stratum", *COUNTS, "base_failed"])

    return (documents.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")
            .mapInArrow(rows, f"doc_id long, stratum string, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean"))


def fit_cutoffs(measured: DataFrame, labels: DataFrame) -> dict[str | None, list[int]]:
    """Cutoffs per stratum from all labelled documents (doc_id, quality 0 or 1).

    ``measured`` is what ``measure`` returns; documents that fail the base rules are left out. Only
    counts by stratum, rule and statistic reach the driver. A stratum gets cutoffs only after
    hundreds of labels, so few have any.
    """
    marks = (labels.where("doc_id is not null and quality in (0, 1)")
             .groupBy("doc_id").agg(F.min(F.col("quality") == 1).alias("good")))
    values = [F.least(F.expr(f"100 * {a} div greatest({b}, 1)"), F.lit(_TOP)) for a, b in RULES.values()]
    tally = (measured.where("not base_failed").select("doc_id", "stratum", F.array(*values).alias("values")).join(marks, "doc_id")
             .select("stratum", "good", F.posexplode("values").alias("rule", "value")).groupBy("stratum", "rule", "value", "good").count())
    rows = [tuple(r) for r in tally.collect()]
    return select_cutoffs(rows, len({r[0] for r in rows}))


def _verdicts(counts: np.ndarray, strata: pa.Array, cutoffs: dict[str | None, list[int]]) -> np.ndarray:
    none = [_TOP] * len(RULES)
    limits = np.array([cutoffs.get(s, none) for s in strata.to_pylist()], np.int64).reshape(-1, len(RULES))
    return ~base_failed(counts) & (statistics(counts) <= limits).all(axis=1)


def judge(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per row of ``documents`` (doc_id, text and the stratum): the ``COUNTS``, base_failed, kept.

    Null, empty and wordless texts have counts of 0 and fail the base rules. A null stratum is a
    stratum of its own. Repeated rows are each returned, an empty table gives no rows; without
    labels only the base rules reject. Other columns are not read.
    """
    measured = Scratch(documents.sparkSession, "quality-rules").save(measure(documents, stratum), "measured")
    cutoffs = fit_cutoffs(measured, labels)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch[c].to_numpy() for c in COUNTS], 1)
            kept = pa.array(_verdicts(counts, batch["stratum"], cutoffs))
            yield pa.record_batch([*(batch[c] for c in names), kept], [*names, "kept"])

    names = ["doc_id", *COUNTS, "base_failed"]
    return measured.mapInArrow(rows, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean")


def keep_passing(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass all rules, with all their columns."""
    cutoffs = fit_cutoffs(measure(documents, stratum), labels)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_verdicts(_all_counts(batch["text"]), batch[stratum].cast(pa.string()), cutoffs)))

    return documents.mapInArrow(passing, documents.schema)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over the documents table, with cutoffs by language from the labels table."""
    return judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
