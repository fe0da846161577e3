"""Vectorised 64-bit hashes of words and of every window of a sequence.

A window's hash is a difference of two prefix sums, so it costs the same for any
length, and equal windows get equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.zeros(256, bool)
BLANK[list(b" \t\n\v\f\r")] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < count:
        size = 1 << (count - 1).bit_length()
        for name, factor in (("up", int(BASE)), ("down", pow(int(BASE), -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:count], _powers["down"][:count]


class WindowHashes:
    """Hashes of windows ``[start, end)`` of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of the window of ``length`` that starts at each position."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[:len(self.sums) - length])


def word_hashes(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of some texts in turn, and where each text's words begin
    (one more entry marks the end).  Words are split at ASCII white space."""
    flat = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    blank = BLANK[flat]
    edge = np.flatnonzero(np.diff(blank, prepend=True)) if len(flat) else np.zeros(0, int)
    start, end = edge[::2], edge[1::2]
    hashes = WindowHashes(BYTE_VALUE[flat]).of(start, end)
    first = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    return hashes, np.searchsorted(start, first)
