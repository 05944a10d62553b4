"""Tokens of a text with what a tagger looks at: shape, neighbouring words and the
kind of text around.

A token is a run of letters and digits or a single sign.  Everything is worked out on
arrays of code points, so a token costs no Python object.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLANK, DIGIT, LOWER, UPPER, OTHER, SIGN = range(6)
KINDS = np.full(129, SIGN, np.uint8)
KINDS[[*range(9, 14), 32]] = BLANK
KINDS[48:58], KINDS[97:123], KINDS[65:91], KINDS[128] = DIGIT, LOWER, UPPER, OTHER
VOWEL = np.isin(np.arange(129), [ord(c) for c in "aeiouy"])

WORDS = 2**14  # buckets of word identities
#: Number of values of each feature.
SIZES = np.array([256, 64, 32, 64, WORDS, WORDS, WORDS, WORDS, WORDS, 256, 256, 64])
OFFSETS = np.r_[0, SIZES.cumsum()]
LONGEST_WORD = 16  # longer tokens and those with digits have no identity


@dataclass
class Tokens:
    starts: np.ndarray  # code points
    ends: np.ndarray
    lines: np.ndarray  # number of the token's line
    attached: np.ndarray  # whether it follows the one before without a blank
    features: np.ndarray  # places in one table of weights, a column for each feature


def text_kind(text: str) -> int:
    """Which of 16 kinds of text this is, by its share of signs and digits: prose,
    tables and settings differ in both."""
    codes = text.encode("utf-8", "replace")
    kinds = np.bincount(KINDS[np.minimum(np.frombuffer(codes, np.uint8), 128)], minlength=6) / max(len(codes), 1)
    return int(np.searchsorted([0.03, 0.06, 0.12], kinds[SIGN]) * 4 + np.searchsorted([0.005, 0.02, 0.1], kinds[DIGIT]))


def _at(values: np.ndarray, lines: np.ndarray, step: int) -> np.ndarray:
    """The value of the token ``step`` places on, or 0 beyond the line's ends."""
    out = np.zeros_like(values)
    here, there = (slice(None, -step), slice(step, None)) if step > 0 else (slice(-step, None), slice(None, step))
    out[here] = np.where(lines[here] == lines[there], values[there], 0)
    return out


def tokens_of(text: str, kinds_of_text: list[int], places: np.ndarray | None = None) -> Tokens:
    """All tokens of a text; features of neighbours end at the line's ends.

    Several texts may be joined by line ends; ``places`` then has their starts."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = KINDS[np.minimum(codes, 128)]
    run = (kinds != BLANK) & (kinds != SIGN)
    before, after = np.r_[False, run[:-1]], np.r_[run[1:], False]
    sign = kinds == SIGN
    starts, ends = np.flatnonzero(sign | (run & ~before)), np.flatnonzero(sign | (run & ~after)) + 1
    if not len(starts):
        return Tokens(starts, ends, starts, starts > 0, np.zeros((0, len(SIZES)), np.int64))
    lines = np.searchsorted(np.flatnonzero(codes == 10), starts)

    def count(where: np.ndarray) -> np.ndarray:
        return np.add.reduceat(where.astype(np.int32), starts)

    digits, upper = count(kinds == DIGIT), count(kinds == UPPER)
    lower, other = count(kinds == LOWER), count(kinds == OTHER)
    small = np.where(kinds == UPPER, codes + 32, codes)
    digit = kinds == DIGIT
    changes = count(before & run & (digit != np.r_[False, digit[:-1]]))
    hexadecimal = count(digit | ((small >= 97) & (small <= 102))) == ends - starts
    vowels = count(VOWEL[np.minimum(small, 128)])
    length = np.searchsorted([2, 4, 6, 9, 16, 24, 40], ends - starts, side="right")
    signs = sign[starts]
    flags = (digits > 0) + 2 * (lower > 0) + 4 * (upper > 0) + 8 * (other > 0)
    shape = np.where(signs, 128 + codes[starts] % 128, flags * 8 + length)

    place = np.arange(len(codes)) - np.r_[np.zeros(starts[0], int), np.repeat(starts, np.diff(np.r_[starts, len(codes)]))]
    powers = np.cumprod(np.full(LONGEST_WORD, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    letters = np.where((kinds == BLANK) | (place >= LONGEST_WORD), 0, small.astype(np.uint64) * powers[place % LONGEST_WORD])
    names = np.add.reduceat(letters, starts)
    names = (names ^ (names >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(40)
    word = (names % np.uint64(WORDS - 2)).astype(np.int64) + 2
    word[(digits > 0) | (ends - starts > LONGEST_WORD)] = 1  # 0 stands for no token

    attached = np.r_[False, starts[1:] == ends[:-1]]
    own = 0 if places is None else np.searchsorted(places, starts, side="right") - 1
    features = [
        shape,
        np.minimum(changes, 7) * 8 + length,
        hexadecimal * 16 + attached * 8 + length,
        np.where(signs, 0, np.minimum(vowels * 8 // np.maximum(lower + upper, 1), 7) * 8 + length),
        word,
        *(_at(word, lines, step) for step in (-1, -2, -3, 1)),
        _at(shape, lines, -1),
        _at(shape, lines, 1),
        np.array(kinds_of_text)[own] * 4 + (digits > 0) * 2 + signs,
    ]
    return Tokens(starts, ends, lines, attached, np.stack(features, 1) + OFFSETS[:-1])
