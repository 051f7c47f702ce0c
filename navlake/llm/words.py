"""Words of a text and hashes of word windows, for operators that work on Arrow batches.

Words are runs of anything but a space, tab, newline, vertical tab, form feed
or carriage return.  Hashes have 64 bits and depend on the words alone, so
they agree between executors and runs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))
_HALF = np.uint64(32)


class Memo(dict):
    """Remembers a function's value for each word, and starts afresh when it holds ``most`` words."""

    def __init__(self, function: Callable, most: int = 1_000_000):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.function(word)
        return value


def split_words(text: str | None, fold_case: bool = False) -> list[bytes]:
    """The words as UTF-8; ``fold_case`` lower-cases A-Z and nothing else."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if fold_case else raw).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of hashes."""
    h = (left * _A) ^ (right + _C)
    h ^= h >> _HALF
    h *= _B
    h ^= h >> _HALF
    return h


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive items, by doubling; empty if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    out, done, power, width = None, 0, hashes, 1
    while True:
        if n & width:
            out = power[:count] if out is None else pair_hash(out, power[done:done + count])
            done += width
        if done == n:
            return out
        power = pair_hash(power[:-width], power[width:])
        width *= 2


def as_long(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed integers, as Spark stores them."""
    return np.ascontiguousarray(hashes).view(np.int64)
