"""Words of a text and their hashes, as used inside Python tasks.

Texts travel as UTF-8 bytes: ``bytes.lower`` changes A-Z only and
``bytes.split`` separates at the ASCII white space characters, so a word is a
run of anything else.
"""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """64-bit hash of each word, remembered for a bounded number of words: some 30 MB
    in each Python worker."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_set(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words in a text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = hashes.of((text or b"").lower().split())
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = np.full(count, size, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return np.unique(mix(runs))
