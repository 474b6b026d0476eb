"""Words of a text and rolling hashes over them, shared by the operators on word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 600_000  # hashed words that a Python worker remembers
BASE = 0x9E3779B97F4A7C15  # odd, so that no word of a window loses its weight


class WordHashes(dict):
    """64-bit hash by word; emptied when full, as rare words would fill it for good."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8; none for null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of all windows of ``size`` consecutive values, spread over 64 bits.

    Windows of one, two, four ... values are combined, so the work grows with the
    logarithm of the size.
    """
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    hashes, covered = np.zeros(len(values) + 1, np.uint64), 0
    doubled, width = values, 1
    while True:
        weight = np.uint64(pow(BASE, width, 1 << 64))
        if size & width:
            hashes = hashes[:len(doubled) - covered] * weight + doubled[covered:]
            covered += width
        if covered == size:
            break
        doubled = doubled[:-width] * weight + doubled[width:]
        width *= 2
    mixed = hashes[:count]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    width, smallest = 1, values
    while 2 * width <= size:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    return np.minimum(smallest[:len(values) - size + 1], smallest[size - width:]) if size > width else smallest
