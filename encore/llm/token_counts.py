"""Token counts of every prefix of a text, by dynamic programming over prefixes.

The encoding of a prefix ends in one last token, and what stands before it is the encoding of a
shorter prefix. So the count at each prefix is the count at an earlier one plus one. With the
counts of all prefixes at hand, truncation and budget questions need no further encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bytelevel import Vocabulary, WordIds, load_vocabulary, merge_bytes, pretoken_blocks, ragged, tokenizer_file, white_space
from encore.llm.tables import read_table

_KEPT_PAIRS = 400_000


class PrefixTokens:
    """The token count of every prefix of a pre-token's bytes (held as Latin-1 characters).

    An automaton lists the tokens that end at each byte, longest first. The last token of a prefix
    is the one that stays a token of its own next to the last token of what stands before it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.ranks, self.special = vocabulary.ranks, vocabulary.special
        self._tokens = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self._tokens.add_word(token.decode("latin-1"))
        self._tokens.make_automaton()
        self._cuts: dict[str, int] = {}

    def _cut(self, pair: str) -> int:
        """Where the encoding of two tokens' bytes is cut, 0 unless it has two tokens."""
        if len(self._cuts) > _KEPT_PAIRS:
            self._cuts.clear()
        tokens = merge_bytes(pair.encode("latin-1"), self.ranks)
        self._cuts[pair] = cut = len(tokens[0]) if len(tokens) == 2 else 0
        return cut

    def counts(self, word: str) -> list[int]:
        """Tokens in word[:1], word[:2], ... word[:len(word)]."""
        lengths, count, cuts, done = [], [], self._cuts, -1
        for end, size in self._tokens.iter(word):
            if end == done:
                continue
            start = end + 1 - size
            if start:
                before = start - lengths[start - 1]
                pair = word[before:end + 1]
                cut = cuts.get(pair)
                if (self._cut(pair) if cut is None else cut) != start - before:
                    continue
                count.append(count[start - 1] + 1)
            else:
                count.append(1)
            lengths.append(size)
            done = end
        return count

    def by_character(self, word: str) -> list[int]:
        """Tokens in each prefix of whole characters, cut as the tokenizer would cut that prefix."""
        if word in self.special:
            return [0] * (len(word) - 1) + [1]  # a prefix that ends inside counts as one before it
        if word in ("'re", "'ve", "'ll"):
            return [1, 2, 1]  # without its last letter, the apostrophe stands alone
        if word.isascii():
            return self.counts(word)
        counts = self.counts(word.encode().decode("latin-1"))
        ends = accumulate(len(c.encode()) for c in word)
        return [counts[e - 1] for e in ends]


def _white_runs(pretokens, counts: np.ndarray, before: np.ndarray, prefix: PrefixTokens) -> None:
    """Correct the prefixes that end a run of white space of two characters or more.

    There the run is one pre-token, while in the longer text its last character goes its own way.
    """
    starts, text = pretokens.starts, pretokens.text
    blank = np.zeros(len(starts) + 1, bool)
    blank[:-1] = white_space(pretokens.points[starts])
    blank[pretokens.offsets] = False  # what starts a text ends no run
    for i in (np.flatnonzero(blank[1:] & white_space(pretokens.points[pretokens.ends - 1])) + 1).tolist():
        end = int(starts[i]) + 1
        counts[end - 1] = before[i - 1] + prefix.counts(text[starts[i - 1]:end].encode().decode("latin-1"))[-1]


def prefix_counts(texts: pa.Array, prefix: PrefixTokens, words: WordIds) -> Iterator[np.ndarray]:
    """For each text, the tokens in its first 1, 2, ... characters (nothing for an empty one)."""
    for _, _, cut in pretoken_blocks(texts, prefix.special):
        if not len(cut.points):
            yield from (np.zeros(0, np.int64) for _ in range(len(cut.offsets) - 1))
            continue
        row = words.look_up(cut)
        first, size = words.first[row], words.count[row]
        totals = words.ids[first + size - 1].astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(totals)])
        before = sums[:-1] - np.repeat(sums[cut.offsets[:-1]], np.diff(cut.offsets))
        counts = words.ids[ragged(first, size)] + np.repeat(before, size)
        _white_runs(cut, counts, before, prefix)
        for a, b in zip(cut.text_offsets[:-1], cut.text_offsets[1:]):
            yield counts[a:b]


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 512, keep_prefixes: bool = False) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_bytes, n_tokens, over_limit and fitting_chars.

    ``tokenizer`` is the path of a byte-level .json or .tiktoken file, readable on every executor.
    ``fitting_chars`` is the length of the longest prefix of at most ``limit`` tokens. With
    ``keep_prefixes``, ``prefix_steps`` holds one signed byte per character: the running sum of
    the first k is the exact token count of the first k characters, for any later budget. A
    special string counts as one token; a prefix never ends inside one. Null texts count as empty
    ones, with no tokens. Repeated rows are each returned, other columns are not read.
    """
    columns = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = PrefixTokens(load_vocabulary(tokenizer))
        words = WordIds(lambda new: [prefix.by_character(w) for w in new])
        for batch in batches:
            tokens, fitting, steps = [], [], []
            for counts in prefix_counts(batch["text"], prefix, words):
                tokens.append(int(counts[-1]) if len(counts) else 0)
                if tokens[-1] <= limit:
                    fitting.append(len(counts))
                else:
                    fits = np.flatnonzero(counts <= limit)
                    fitting.append(int(fits[-1]) + 1 if len(fits) else 0)
                if keep_prefixes:
                    steps.append(np.diff(counts, prepend=0).astype(np.int8).tobytes())
            out = [batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64()),
                   pa.array([n > limit for n in tokens], pa.bool_()), pa.array(fitting, pa.int64())]
            names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"]
            if keep_prefixes:
                out, names = [*out, pa.array(steps, pa.binary())], [*names, "prefix_steps"]
            yield pa.record_batch(out, names)

    texts = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return texts.mapInArrow(count, columns + ", prefix_steps binary" * keep_prefixes)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the documents table, by default with byte_bpe_50k.json of TOKENIZER_DIR."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
