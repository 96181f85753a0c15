"""Vectorised hashes of words and of runs of words."""

from __future__ import annotations

import numpy as np

# bytes that separate words
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_SIGNS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASES = (0x9E3779B97F4A7C15 | 3, 0xC2B2AE3D27D4EB4F | 3)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd number modulo 2^64, and their inverses."""
    if base not in _powers or len(_powers[base][0]) <= n:
        size = 1 << n.bit_length()
        up, down = (np.full(size, np.uint64(b)) for b in (base, pow(base, -1, 1 << 64)))
        up[0] = down[0] = 1
        _powers[base] = np.cumprod(up), np.cumprod(down)
    up, down = _powers[base]
    return up[:n + 1], down[:n + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of the texts in turn, and the number of words of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    blank = BLANK[data]
    word = np.diff(np.concatenate([[True], blank]).astype(np.int8))
    starts, ends = np.flatnonzero(word == -1), np.flatnonzero(word == 1)
    up, down = _power(_BASES[0], len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SIGNS[data] * up[:len(data)])])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    edges = np.cumsum(np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts)))
    return hashes, np.diff(np.searchsorted(starts, edges), prepend=0)


def run_hashes(words: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """Hash of the ``size`` words from each position on; ``which`` (0 or 1) picks one of two independent hashes."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    up, down = _power(_BASES[which], len(words))
    own = words if which == 0 else mix(words ^ np.uint64(0x5851F42D4C957F2D))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * up[:len(words)])])
    return mix((sums[size:] - sums[:-size]) * down[:len(words) - size + 1])
