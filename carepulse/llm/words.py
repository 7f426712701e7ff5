"""Words of a text and 64-bit hashes of word windows, computed in bulk inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def split_words(text: str | None) -> list[bytes]:
    """Words as UTF-8 bytes. ``bytes.split`` cuts at ASCII white space only, which is what counts as a gap."""
    return text.encode("utf-8").split() if text else []


class WordHashes(dict):
    """64-bit hash of each word seen, remembered for the next time; forgets all when it grows large."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; none if the text is shorter."""
    n = len(hashes) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= _FACTOR
        total += hashes[k : n + k]
    for shift, factor in zip((30, 27), _MIX, strict=True):
        total ^= total >> np.uint64(shift)
        total *= factor
    return total ^ (total >> np.uint64(31))


def covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``length`` words that begins at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, n_words), -1)
    return np.cumsum(edges[:-1]) > 0
