"""Words of a batch of texts as 64-bit hashes, without a Python object for each word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Every byte's place in the batch weighs in as a power of an odd number; dividing by the
power at the word's start (odd numbers have inverses modulo 2^64) makes equal words equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_CODES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64), dtype=np.uint64)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHasher:
    """``words(texts)`` yields for each text its word hashes with the words' start and end bytes."""

    def __init__(self, lower: bool = False):
        self.lower = lower
        self.up, self.down = _powers(_STEP, 1 << 16), _powers(_BACK, 1 << 16)

    def words(self, texts: list[bytes], at_once: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        k = 0
        while k < len(texts):
            end, size = k + 1, len(texts[k])
            while end < len(texts) and size + len(texts[end]) < at_once:
                size += len(texts[end]) + 1
                end += 1
            yield from self._block(texts[k:end])
            k = end

    def _block(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if len(data) >= len(self.up):
            self.up, self.down = _powers(_STEP, 2 * len(data)), _powers(_BACK, 2 * len(data))
        space = IS_SPACE[data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = edge[::2], edge[1::2]
        codes = _CODES[_LOWER[data] if self.lower else data] * self.up[: len(data)]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
        hashes = mix((total[ends] - total[starts]) * self.down[starts])
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        cut = np.searchsorted(starts, first)
        for k in range(len(texts)):
            own = slice(cut[k], cut[k + 1])
            yield hashes[own], starts[own] - first[k], ends[own] - first[k]


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; none if there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count].copy()
    for k in range(1, n):
        out = out * np.uint64(_STEP) + words[k : count + k]
    return mix(out)


def word_sets(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; of all words together if there are fewer."""
    if not len(words):
        return np.empty(0, np.uint64)
    found = np.sort(windows(words, min(n, len(words))))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]
