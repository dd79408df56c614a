"""Words, lines and hashes of many texts at once.

Works on the text buffer of an Arrow column, so that no Python object is made
per word.  Everything is a function of the text alone: the same text gives the
same hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes of text worked on at a time; a longer single text is still taken whole.
CHUNK_BYTES = 1 << 21
#: Texts worked on at a time; fits in 14 bits.
CHUNK_ROWS = 1 << 13

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Byte -> is it ASCII white space (space, tab, line breaks)?
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True
#: Byte, after lower-casing -> is it an ASCII character other than a digit or letter?
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False
#: Bytes with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class Texts:
    """The bytes of a column of texts, null as empty.

    data: all bytes; bounds: text i is data[bounds[i]:bounds[i + 1]].
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw else np.zeros(0, np.uint8)
        self.data = LOWER[data] if lower else data
        self.bounds = bounds - bounds[0]
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest runs without bytes of the table `apart`, never across texts.

        Gives their starts and ends, and for each text its first run (one more at the end).
        """
        inside = ~apart[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces between line feeds, empty ones too: starts, ends, first line of each text."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.bounds[:-1], breaks + 1])
        ends = np.concatenate([self.bounds[1:], breaks])
        owner = np.concatenate([np.arange(len(self)), np.searchsorted(self.bounds, breaks, "right") - 1])
        starts = starts[np.lexsort((starts, owner))]
        ends = ends[np.lexsort((ends, owner))]
        return starts, ends, np.searchsorted(np.sort(owner), np.arange(len(self) + 1))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_CODES[self.data] * _power(_BASE, len(self.data)), out=self._sums[1:])
        back = _power(_INVERSE, len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n neighbours in order."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = (out + hashes[i:len(hashes) - n + 1 + i]) * np.uint64(_BASE)
    return mix(out)


def window_starts(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of n words within one text, and the text of each."""
    counts = np.maximum(np.diff(first) - (n - 1), 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[:-1][owner] + inner, owner


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text and at most CHUNK_ROWS texts each."""
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)) if batch.num_rows else []
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = min(at + CHUNK_ROWS, max(at + 1, int(np.searchsorted(ends, done + size, "right"))))
            yield batch.slice(at, to - at)
            at = to
