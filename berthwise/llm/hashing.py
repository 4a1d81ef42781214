"""Vectorised hashes of the words and word shingles of one text.

Words are the runs between blanks (space and the control characters 9 to 13),
with A-Z lower-cased.  All words of a text are hashed together: a polynomial
prefix sum over the bytes gives every word's hash with a few array operations.
"""

from __future__ import annotations

import numpy as np

_BLANKS = bytes([32, 9, 10, 11, 12, 13])
#: Blanks become spaces and A-Z become a-z; every other byte stays.
FOLD_CASE = bytes.maketrans(
    _BLANKS + bytes(range(65, 91)), b" " * len(_BLANKS) + bytes(range(97, 123))
)
#: Blanks become spaces; letters keep their case.
KEEP_CASE = bytes.maketrans(_BLANKS, b" " * len(_BLANKS))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones((2, 1), np.uint64)


def power_table(size: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2^64, up to ``size``."""
    global _powers
    if _powers.shape[1] < size:
        table = np.empty((2, max(size, 1 << 16)), np.uint64)
        table[0], table[1] = _BASE, _INVERSE
        table[:, 0] = 1
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as an array, and the start and end of every word in it."""
    letters = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(letters) + 2, np.int8)
    inside[1:-1] = letters != 32
    edges = np.flatnonzero(np.diff(inside))
    return letters, edges[::2], edges[1::2]


def span_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal spans."""
    powers, inverses = power_table(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers[: len(letters)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` neighbouring hashes, at the same cost for any width."""
    powers, inverses = power_table(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    count = max(0, len(values) - width + 1)
    return mix((sums[width:] - sums[:count]) * inverses[:count]) if count else np.empty(0, np.uint64)


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of every word of ``text``, in order."""
    letters, starts, ends = word_bounds((text or "").encode().translate(FOLD_CASE))
    return span_hashes(letters, starts, ends) if len(starts) else np.empty(0, np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` neighbouring word hashes."""
    count = len(words) - width + 1
    if count < 1:
        return np.empty(0, np.uint64)
    combined = words[:count]
    for offset in range(1, width):
        combined = mix(combined) + words[offset : offset + count]
    return mix(combined)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Distinct shingle hashes in rising order.

    A text with fewer words than ``width`` has one shingle, its whole word
    sequence; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(width, len(words))))
