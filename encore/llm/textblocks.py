"""Vectorised word, line and hash arithmetic over blocks of UTF-8 texts.

Python workers receive Arrow batches. These helpers lay a batch's texts side by side in one byte
array and find words, lines and their hashes with numpy, so no Python code runs per word. Blocks
are cut at text borders once they hold about ``BLOCK_BYTES``, so memory follows the longest text,
not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Bytes with A-Z lowered.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Span hashes are polynomials modulo this prime, in two bases. (Modulo a power of two, some unlike
#: long words would share their hash whatever the base.)
_PRIME = (1 << 31) - 1
_BASES = (1_103_515_245, 1_812_433_253 % _PRIME)
_powers: list[tuple[np.ndarray, np.ndarray]] = []


def _fold(x: np.ndarray) -> np.ndarray:
    """A smaller number equal to ``x`` modulo the prime."""
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), _PRIME)) % np.uint64(_PRIME)])
    return out


def _powers_to(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each base its first ``n`` powers and those of its inverse."""
    if not _powers or len(_powers[0][0]) < n:
        size = max(n, BLOCK_BYTES)
        _powers[:] = [(_power_table(base, size), _power_table(pow(base, -1, _PRIME), size)) for base in _BASES]
    return [(up[:n], down[:n]) for up, down in _powers]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``; equal spans hash alike anywhere.

    ``values`` are whole numbers below 2^31. The hash is taken from prefix sums, so its cost does
    not depend on the number of spans that overlap.
    """
    values, halves = values.astype(np.uint64) + np.uint64(1), []
    for up, down in _powers_to(len(values) + 1):
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(_fold(values * up[:-1]), out=sums[1:], dtype=np.uint64)
        halves.append((sums[ends] - sums[starts]) % np.uint64(_PRIME) * down[starts] % np.uint64(_PRIME))
    return mix((halves[0] << np.uint64(32) | halves[1]) + (ends - starts).astype(np.uint64) * _STEP)


class Block:
    """Texts laid side by side: ``data`` holds their bytes, text i is offsets[i]:offsets[i+1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        return Block(LOWER[self.data], self.offsets)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of True bytes, never crossing texts, and each text's
        offsets into them."""
        n = len(self.data)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(self) + 1, np.int64)
        before = np.zeros(n, bool)
        before[1:] = inside[:-1]
        after = np.zeros(n, bool)
        after[:-1] = inside[1:]
        borders = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        before[borders] = False
        after[borders - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """White-space separated words, as ``runs``."""
        return self.runs(~SEPARATORS[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All lines between line feeds, empty ones too: starts, ends and each text's offsets.

        A text of no bytes has one empty line.
        """
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        # A break that ends a text opens an empty line at the next text's start; both starts are
        # equal, so the order within them is decided by the counts alone.
        per_text = np.diff(np.searchsorted(breaks, self.offsets)) + 1
        offsets = np.concatenate([[0], np.cumsum(per_text)])
        ends = np.empty_like(starts)
        ends[:-1] = starts[1:] - 1
        ends[offsets[1:] - 1] = self.offsets[1:]
        return starts, ends, offsets

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_hashes(self.data, starts, ends)


def text_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The texts as large strings, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """Consecutive blocks of a column of texts as (first row, end row, block)."""
    texts = text_array(column)
    if not len(texts):
        return
    _, index, data = texts.buffers()
    offsets = np.frombuffer(index, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        own = offsets[first:end + 1]
        yield first, end, Block(everything[own[0]:own[-1]], own - own[0])
        first = end


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive hashes (none if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _BASE
        out += hashes[k:k + n]
    return mix(out)


@lru_cache(maxsize=4)
def multipliers(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``count`` odd 32-bit factors and offsets for min-wise hashing, fixed by the seed."""
    raw = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * _BASE + np.uint64(seed))
    raw = (raw >> np.uint64(32)).astype(np.uint32)
    return (raw[:count] | np.uint32(1))[:, None], raw[count:][:, None]
