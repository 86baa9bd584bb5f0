"""Hashes of word windows, and the blocks of windows that documents are indexed by.

A document's windows of ``size`` consecutive words are grouped by anchor: the run of ``ANCHOR``
words inside the window whose hash is smallest, leftmost if tied. The anchor depends on the
window's words alone, so equal windows of two documents always have the same anchor hash.
Neighbouring windows mostly share their anchor; such a run of windows is a block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

ANCHOR = 16

_STEP = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2**64
_BACK = pow(_STEP, -1, 1 << 64)
_POSITION_BITS = 28


class Blocks(NamedTuple):
    """Per block: hash of its anchor, hash of all words its windows cover, and its first window;
    a block ends where the next begins, the last one at ``windows``."""

    anchors: np.ndarray
    contexts: np.ndarray
    starts: np.ndarray
    windows: int


class WordHashes(dict):
    """Hash of a word, remembered up to a bound, since few words make up most of a text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 18:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class Passages:
    """Hashes of the word windows of texts; powers are kept between texts."""

    def __init__(self, size: int):
        self.size, self.anchor = size, min(ANCHOR, size)
        self.word = WordHashes()
        self.up = self.down = np.ones(1, np.uint64)

    def _sums(self, words: list[bytes]) -> np.ndarray:
        n = len(words)
        if len(self.up) < n:
            length = np.full(2 * n, _STEP, np.uint64), np.full(2 * n, _BACK, np.uint64)
            for values in length:
                values[0] = 1
            self.up, self.down = (np.multiply.accumulate(values) for values in length)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(np.fromiter(map(self.word.__getitem__, words), np.uint64, n) * self.up[:n], out=sums[1:])
        return sums

    def _between(self, sums: np.ndarray, first: np.ndarray | slice, last: np.ndarray | slice, at: np.ndarray | slice) -> np.ndarray:
        return _mixed((sums[last] - sums[first]) * self.down[at])

    def windows(self, words: list[bytes]) -> np.ndarray:
        """Hash of every window, by its first word."""
        n = len(words) - self.size + 1
        return self._between(self._sums(words), slice(0, n), slice(self.size, None), slice(0, n)) if n > 0 else np.zeros(0, np.uint64)

    def blocks(self, words: list[bytes]) -> Blocks | None:
        """The blocks of a text, or None if it has fewer words than a window."""
        n = len(words) - self.size + 1
        if n <= 0:
            return None
        sums, k = self._sums(words), len(words) - self.anchor + 1
        grams = self._between(sums, slice(0, k), slice(self.anchor, None), slice(0, k))
        low = np.uint64((1 << _POSITION_BITS) - 1)
        ranked = (grams & ~low) | np.arange(k, dtype=np.uint64)
        width, reach = self.size - self.anchor + 1, 1
        while 2 * reach <= width:
            ranked = np.minimum(ranked[:-reach], ranked[reach:])
            reach *= 2
        if reach < width:
            ranked = np.minimum(ranked[: reach - width], ranked[width - reach :])
        at = (ranked & low).astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        ends = np.append(starts[1:], n)
        anchored = at[starts]
        covered = self._between(sums, starts, ends + self.size - 1, starts)
        shape = ((anchored - starts) * 1_000_003 + (ends - starts)).astype(np.uint64)
        return Blocks(grams[anchored], _mixed(covered ^ _mixed(shape)), starts, n)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))
