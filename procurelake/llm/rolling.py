"""Rolling hashes of byte strings, and sampled positions that equal strings have in common."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, (2, 257), np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(which: int, log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = int(_RANDOM[which, 256])
    out = []
    for x in (base, pow(base, -1, 1 << 64)):
        powers = np.full((1 << log_size) + 1, x, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class Hashes:
    """64-bit hashes of any substring of ``data``; ``which`` (0 or 1) names one of two independent functions."""

    def __init__(self, data: np.ndarray, which: int = 0) -> None:
        powers, self._inverse = _powers(which, max(17, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_RANDOM[which, :256][data] * powers[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position on."""
        count = len(self._sums) - size
        return _mixed((self._sums[size:] - self._sums[:count]) * self._inverse[:count])


def _mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x


def anchors(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first smallest of every ``width`` neighbours in ``grams``, as runs ``(first, last, position)``.

    All windows from ``first`` to ``last`` have their smallest hash at ``position``.  The
    choice depends on the window's content alone, so equal windows choose the same place.
    """
    low = np.uint64(0xFFFFFFFF)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
    chosen = (least & low).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    return first, np.append(first[1:], len(chosen)) - 1, chosen[first]
