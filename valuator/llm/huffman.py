"""Canonical, length-limited Huffman codes over arrays of token ids."""

from __future__ import annotations

import numpy as np

LONGEST = 20
CHECKPOINT = 256  # tokens between stored bit offsets


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code, at most ``longest``, for the least total size (package-merge).

    Symbols that never occur get 0.
    """
    lengths, used = np.zeros(len(counts), np.int64), np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights, own = counts[used].astype(np.int64), []
    merged = weights[:0]
    for _ in range(longest):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        own.append(order < len(used))
    take = 2 * len(used) - 2
    for single in reversed(own):
        symbols = int(single[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class Code:
    """Codes and the decoding table that follow from the code lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.int64)
        self.longest = max(1, int(self.lengths.max(initial=0)))
        used = np.flatnonzero(self.lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        room = np.int64(1) << (self.longest - self.lengths[used])
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[used] = (np.cumsum(room) - room) >> (self.longest - self.lengths[used])
        self.table = np.zeros(1 << self.longest, np.int32)
        self.table[: room.sum()] = np.repeat(used, room)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits of ``ids`` as 64-bit words, and the bit offset of every 256th id."""
        bits, codes = self.lengths[ids], self.codes[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        words = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, np.uint64)
        if len(ids):
            word, over = starts >> 6, (starts & 63) + bits - 64
            inside = np.where(over > 0, codes >> np.maximum(over, 0).astype(np.uint64), codes << np.maximum(-over, 0).astype(np.uint64))
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.add.reduceat(inside, first)
            cut = np.flatnonzero(over > 0)
            words[word[cut] + 1] += codes[cut] << (64 - over[cut]).astype(np.uint64)
        return words, starts[::CHECKPOINT]

    def decode(self, words: np.ndarray, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids; all stretches between checkpoints are read side by side."""
        at = checkpoints.astype(np.int64)
        out = np.zeros((CHECKPOINT, len(at)), np.int32)
        down = np.uint64(64 - self.longest)
        padded = np.append(words, np.zeros(2, np.uint64))
        last = len(words)
        for step in range(min(CHECKPOINT, count)):
            word, shift = np.minimum(at >> 6, last), (at & 63).astype(np.uint64)
            ahead = (padded[word] << shift) | (padded[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift))
            out[step] = self.table[(ahead >> down).astype(np.int64)]
            at = at + self.lengths[out[step]]
        return out.T.ravel()[:count]
