"""Byte-level BPE vocabularies and vectorised pre-tokenisation.

A byte-level tokenizer first cuts a text into pre-tokens (a word with its leading blank, a number,
punctuation, white space), then merges the bytes of each pre-token on its own. Here the cuts of a
whole block of texts are found with numpy, and each distinct pre-token is encoded once per worker.
"""

from __future__ import annotations

import base64
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from encore.llm.textblocks import span_hashes, text_array

#: The pre-token pattern that the cuts below reproduce.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_CHARS = 250_000
CACHED_WORDS = 400_000

_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_LETTER, _NUMBER, _SPACE, _OTHER = range(4)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_WHITE] = _SPACE
    return table


def white_space(points: np.ndarray) -> np.ndarray:
    return _classes()[points] == _SPACE


def pretoken_starts(points: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of texts laid side by side begin.

    ``points`` are code points; ``borders`` the first positions of texts that are not empty.
    """
    n = len(points)
    kind = _classes()[points]
    start = np.ones(n, bool)
    start[1:] = kind[1:] != kind[:-1]
    start[borders] = True
    new_text = np.zeros(n + 1, bool)
    new_text[borders] = True
    new_text[n] = True
    # The last of a run of white space before something else stands alone, or joins what follows
    # if it is a blank.
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~new_text[1:n])
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False
    # Contractions: an apostrophe that starts a pre-token takes its suffix along.
    marks = np.flatnonzero(start & (points == 0x27))
    marks = marks[~new_text[marks + 1]]
    if len(marks):
        one = points[marks + 1]
        room = ~new_text[marks + 2]
        two = np.where(room, points[np.minimum(marks + 2, n - 1)], 0)
        length = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
        pair = one.astype(np.int64) << 32 | two
        length[np.isin(pair, [ord(x[0]) << 32 | ord(x[1]) for x in ("re", "ve", "ll")])] = 2
        marks, length = marks[length > 0], length[length > 0]
        start[marks + 1] = False
        after = marks + 1 + length
        inside = ~new_text[after]
        start[after[inside]] |= kind[after[inside]] == _LETTER
    return np.flatnonzero(start)


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names, which every executor can read."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """The tokens of a byte-level BPE as bytes with their merge ranks, and its special strings."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.ranks, self.special = ranks, special


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` rank file or a byte-level ``.json`` tokenizer.

    In such a .json file ids follow the order of merges, and a token's printable stand-in
    characters map back to bytes.
    """
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return Vocabulary({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}, {})
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    special = {t["content"]: t["id"] for t in held["added_tokens"]}
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
    return Vocabulary({bytes(map(byte_of.__getitem__, token)): rank for token, rank in held["model"]["vocab"].items()
                       if token not in special}, special)


def ragged(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The positions first[i], first[i] + 1, ... (count[i] of them) of all i in turn."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


class HeldWords:
    """Words as code points, one after another, to compare others with."""

    def __init__(self):
        self.points, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, words: list[str]) -> None:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.concatenate([self.starts, len(self.points) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.points = np.concatenate([self.points, np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)])

    def equal(self, rows: np.ndarray, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether each span of ``points`` is the word held in its row."""
        same = self.sizes[rows] == ends - starts
        at = np.flatnonzero(same)
        sizes = self.sizes[rows[at]]
        unlike = points[ragged(starts[at], sizes)] != self.points[ragged(self.starts[rows[at]], sizes)]
        if unlike.any():
            same[at[np.repeat(np.arange(len(at)), sizes)[unlike]]] = False
        return same


class WordIds:
    """A list of numbers for each distinct pre-token, found by hash and confirmed by its text.

    ``encode`` makes the lists (its ids, say) of pre-tokens that are new to this worker: those of
    word i are ``ids[first[i]:first[i] + count[i]]``. Holds at most about ``CACHED_WORDS`` words of
    earlier blocks, then starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.keys, self.rows, self.held = np.zeros(0, np.uint64), np.zeros(0, np.int64), HeldWords()
        self.first, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _add(self, words: list[str]) -> np.ndarray:
        found = self.encode(words)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        rows = len(self.first) + np.arange(len(found))
        self.held.add(words)
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(counts) - counts])
        self.count = np.concatenate([self.count, counts])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))])
        return rows

    def look_up(self, cut: Pretokens, hashes: np.ndarray | None = None, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The row of each pre-token of ``cut`` (or of the chosen ones) in ``first`` and ``count``."""
        if len(self.first) > CACHED_WORDS:
            self._clear()
        hashes = (cut.hashes() if hashes is None else hashes)[chosen]
        starts, ends = cut.starts[chosen], cut.ends[chosen]
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        new = self.keys[place] != distinct if len(self.keys) else np.ones(len(distinct), bool)
        if new.any():
            keys = np.concatenate([self.keys, distinct[new]])
            rows = np.concatenate([self.rows, self._add(cut.texts(starts[at[new]], ends[at[new]]))])
            order = np.argsort(keys, kind="stable")
            self.keys, self.rows = keys[order], rows[order]
            place = np.searchsorted(self.keys, distinct)
        rows = self.rows[place][back]
        other = np.flatnonzero(~self.held.equal(rows, cut.points, starts, ends))
        if len(other):  # another word of the same hash
            rows[other] = self._add(cut.texts(starts[other], ends[other]))
        return rows


class Pretokens:
    """The pre-tokens of some texts: ``starts`` and ``ends`` in code points, ``offsets`` by text.

    A special string is a pre-token of its own, and what stands before and after it is cut as if
    it were a text of its own.
    """

    def __init__(self, text: str, offsets: np.ndarray, special: Iterable[str] = ()):
        self.text, self.text_offsets = text, offsets
        self.points = points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(points):
            borders = np.unique(offsets[:-1][np.diff(offsets) > 0])
            own = [(m.start(), m.end()) for m in re.finditer("|".join(map(re.escape, special)), text)] if special else []
            own = [(a, b) for a, b in own if np.searchsorted(borders, a, "right") == np.searchsorted(borders, b - 1, "right")]
            if own:
                borders = np.unique(np.concatenate([borders, np.array(own).ravel()]))
                borders = borders[borders < len(points)]
            self.starts = pretoken_starts(points, borders)
            for a, b in own:
                self.starts = self.starts[(self.starts <= a) | (self.starts >= b)]
        else:
            self.starts = np.zeros(0, np.int64)
        self.ends = np.append(self.starts[1:], len(points)) if len(self.starts) else self.starts
        self.offsets = np.searchsorted(self.starts, offsets)

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        return [self.text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]

    def hashes(self) -> np.ndarray:
        return span_hashes(self.points, self.starts, self.ends)


def pretoken_blocks(column: pa.Array, special: Iterable[str] = ()) -> Iterator[tuple[int, int, Pretokens]]:
    """Consecutive rows of a column of texts with their pre-tokens."""
    texts = text_array(column)
    first, held, size = 0, [], 0
    for i, text in enumerate(texts.to_pylist()):
        held.append(text)
        size += len(text)
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, held), np.int64, len(held)))])
            yield first, i + 1, Pretokens("".join(held), offsets, special)
            first, held, size = i + 1, [], 0


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The tokens of a short word, merging the neighbours of the lowest rank first."""
    parts = [word[i:i + 1] for i in range(len(word))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, 1 << 31), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == 1 << 31:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts
