"""Prefix polynomial hashes: the hash of any stretch of bytes from two table look-ups."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Words hashed at a time, so that long documents need no more memory.
BLOCK_WORDS = 1 << 17

_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, n at least."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial of some bytes; one longer than the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _power_tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of the stretches [start, end): equal for equal bytes anywhere."""
    h = (sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts]
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def word_windows(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of all windows of `size` consecutive words; empty with fewer words."""
    parts = []
    for at in range(0, max(0, len(words) - size + 1), BLOCK_WORDS):
        block = words[at : at + BLOCK_WORDS + size - 1]
        sums = prefix_hashes(np.frombuffer(b" ".join(block) + b" ", np.uint8))
        ends = np.cumsum(np.fromiter(map(len, block), np.int64, len(block)) + 1)
        starts = np.concatenate(([0], ends[:-1]))
        parts.append(span_hashes(sums, starts[: len(block) - size + 1], ends[size - 1 :]))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
