"""Split and hash the words of many texts at once, on the raw UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return.  Those bytes never occur inside a multi-byte character, so whole texts can be split
without decoding them.  Memory is about 60 bytes for each byte of the chunk in hand; a chunk
holds about ``CHUNK_BYTES`` of text, or one text if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PUNCTUATION = np.ones(256, bool)
_PUNCTUATION[128:] = _PUNCTUATION[48:58] = _PUNCTUATION[65:91] = _PUNCTUATION[97:123] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 5


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys (a plain sort is several times faster than ``np.unique`` here)."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def _powers(n: int, base: int = _BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(4096)


@dataclass
class Words:
    """The words of consecutive texts: byte ranges in ``data``, and where each text's words begin."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray | None = None

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes."""
        if self.sums is None:
            self.sums = self._sums()
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        length = (ends - self.starts).astype(np.uint64)
        return mix(self.sums[ends] - self.sums[self.starts] + length * np.uint64(0xD6E8FEB86659FD93))

    def _sums(self) -> np.ndarray:
        """Running sums of (byte + 1) * base ** (place in the word), modulo 2 ** 64."""
        global _POWERS
        sums = np.zeros(len(self.data) + 1, np.uint64)
        if len(self.starts):
            longest = int((self.ends - self.starts).max())
            powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
            spans = np.diff(np.append(self.starts, len(self.data)))
            place = np.arange(self.starts[0], len(self.data)) - np.repeat(self.starts, spans)
            np.minimum(place, len(powers) - 1, out=place)
            values = (self.data[self.starts[0] :].astype(np.uint64) + np.uint64(1)) * powers[place]
            np.cumsum(values, out=sums[self.starts[0] + 1 :])
        return sums


def split_words(
    column: pa.Array, lower: bool = False, bare: bool = False, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, Words]]:
    """Yield (row of the first text, its words) for chunks of a string column; null is empty.

    ``lower`` lower-cases A to Z; ``bare`` also ends words at ASCII punctuation, which is dropped.
    """
    apart = _PUNCTUATION if bare else _SPACE
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        data = raw[offsets[row] : offsets[stop]]
        yield row, _words(_LOWER[data] if lower else data, offsets[row : stop + 1] - offsets[row], apart)
        row = stop


def _words(data: np.ndarray, bounds: np.ndarray, apart: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~apart[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edges] = inside[1:-1][edges]
    last = edges[edges > 0] - 1
    finishes[last] = inside[1:-1][last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive word hashes starting at each place where that many follow."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)
