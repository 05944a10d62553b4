"""Probability of words under all of their segmentations into subwords.

A word is written by drawing pieces until one that ends a word comes up.  Its
probability is the sum over every way to segment it, computed by a forward
recursion in log space over the lattice of its bytes.  Words of the same length
are worked through together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from tokenizers import Tokenizer

from salesgrid.llm.tokens import BYTE_LEVEL

_STEP = 0x100000001B3
_MASK = 0xFFFFFFFFFFFFFFFF
_CELLS = 2_000_000  # bytes of words handled at once


def _extended(value, byte):
    """The hash of a byte string that grows by one byte, for numbers and arrays."""
    return ((value ^ (byte + 1)) * _STEP) & _MASK


@dataclass
class Pieces:
    """Subwords with the natural logarithm of their probabilities.

    ``prefixes`` holds the hashes of all their beginnings, sorted; ``inner`` and
    ``last`` say which piece each of them is within a word and at its end, or -1.
    """

    log_p: np.ndarray
    prefixes: np.ndarray
    inner: np.ndarray
    last: np.ndarray

    @classmethod
    def of_vocabulary(cls, path: str) -> Pieces:
        """The pieces of a byte-level vocabulary with word ends.  Lower ids were
        merged earlier; they start out as the likelier ones, by Zipf's law."""
        to_byte = {chr(c): b for b, c in BYTE_LEVEL.items()}
        weights: dict[tuple[bytes, bool], float] = {}
        vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
        for piece, rank in sorted(vocabulary.items(), key=lambda item: item[1]):
            text = piece.removesuffix("</w>")
            if not text or text.startswith("<|") and len(text) > 4:
                continue  # special tokens are no text
            data = bytes(to_byte.get(c, ord(c) & 0xFF) for c in text)
            weights.setdefault((data, piece.endswith("</w>")), 1 / (rank + 100))
        return cls.of_weights(weights)

    @classmethod
    def of_weights(cls, weights: dict[tuple[bytes, bool], float]) -> Pieces:
        """Pieces by their bytes and whether they end a word."""
        found: dict[int, list[int]] = {}
        for number, (data, last) in enumerate(weights):
            value = 0
            for byte in data:
                value = _extended(value, byte)
                found.setdefault(value, [-1, -1])
            found[value][last] = number
        prefixes = np.array(sorted(found), np.uint64)
        inner, last = np.array([found[p] for p in prefixes.tolist()]).T
        likely = np.array(list(weights.values()))
        return cls(np.log(likely / likely.sum()), prefixes, inner.copy(), last.copy())

    def _edges(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, rows and pieces of every lattice edge, by start.  A row is
        followed only as long as some piece begins with its bytes."""
        columns = words.T.astype(np.uint64)
        length = len(columns)
        for start in range(length):
            rows, value = np.arange(len(words)), np.zeros(len(words), np.uint64)
            for end in range(start + 1, length + 1):
                value = _extended(value, columns[end - 1][rows])
                place = np.searchsorted(self.prefixes, value).clip(max=len(self.prefixes) - 1)
                begun = self.prefixes[place] == value
                rows, value, place = rows[begun], value[begun], place[begun]
                if not len(rows):
                    break
                pieces = (self.last if end == length else self.inner)[place]
                whole = pieces >= 0
                if whole.any():
                    yield start, end, rows[whole], pieces[whole]

    def _forward(self, words: np.ndarray, edges) -> np.ndarray:
        reach = np.full((words.shape[1] + 1, len(words)), -np.inf)
        reach[0] = 0
        for start, end, rows, pieces in edges:
            reach[end][rows] = np.logaddexp(reach[end][rows], reach[start][rows] + self.log_p[pieces])
        return reach

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability over all segmentations."""
        out = np.empty(len(words))
        for rows, block in _by_length(words):
            out[rows] = self._forward(block, self._edges(block))[-1]
        return out

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, over all segmentations."""
        used = np.zeros(len(self.log_p))
        for members, block in _by_length(words):
            edges = list(self._edges(block))
            forward = self._forward(block, edges)
            back = np.full(forward.shape, -np.inf)
            back[-1] = 0
            times = np.log(counts[members]) - forward[-1]
            for start, end, rows, pieces in reversed(edges):
                step = self.log_p[pieces] + back[end][rows]
                back[start][rows] = np.logaddexp(back[start][rows], step)
                share = np.exp(forward[start][rows] + step + times[rows])
                used += np.bincount(pieces, share, len(used))
        return used

    def refitted(self, used: np.ndarray, smoothing: float = 0.1) -> Pieces:
        """The pieces with probabilities in proportion to their use.  The
        smoothing keeps every byte, and so every word, possible."""
        weights = used + smoothing
        return replace(self, log_p=np.log(weights / weights.sum()))


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    lengths, starts = np.unique(sizes[order], return_index=True)
    for length, rows in zip(lengths, np.split(order, starts[1:])):
        step = max(1, _CELLS // (int(length) * min(int(length), 16)))
        for start in range(0, len(rows), step):
            part = rows[start : start + step]
            data = np.frombuffer(b"".join([words[i] for i in part]), np.uint8)
            yield part, data.reshape(len(part), int(length))
