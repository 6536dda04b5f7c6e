"""Compact binary columns for number arrays that cross a shuffle."""

from __future__ import annotations

import numpy as np
import zstandard

_KINDS = [np.dtype(t) for t in ("u1", "u2", "u4", "i8", "f4", "f8")]


def pack(values: np.ndarray) -> bytes:
    """Compress an array in the smallest type that holds it; high and low bytes are kept apart."""
    if values.dtype.kind in "iu":
        low, high = (int(values.min()), int(values.max())) if len(values) else (0, 0)
        kind = 3 if low < 0 or high >= 1 << 32 else 0 if high < 1 << 8 else 1 if high < 1 << 16 else 2
    else:
        kind = 4 if values.dtype == np.float32 else 5
    planes = values.astype(_KINDS[kind]).view(np.uint8).reshape(len(values), _KINDS[kind].itemsize).T
    return bytes([kind]) + zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    kind = _KINDS[data[0]]
    flat = np.frombuffer(zstandard.decompress(data[1:]), np.uint8)
    planes = flat.reshape(kind.itemsize, len(flat) // kind.itemsize)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each range, one range after another."""
    if not len(starts):
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
