"""Texts of an Arrow batch as flat byte arrays, and hashes of the words in them.

Arrow already holds a column of strings as one byte buffer, so NumPy can cut
and hash all words of a batch at once, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; temporary arrays take about 50 times as much memory.
BLOCK = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
#: One value per byte, and 0 for what separates words.
_SYMBOLS = np.append(np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.int64), 0).astype(_U)
_SEPARATOR = 256
_powers = [np.ones(1, _U), np.ones(1, _U)]


def letter_table(separators: bytes) -> np.ndarray:
    """For each byte its value with A to Z lower-cased, or 256 if it separates words."""
    table = np.arange(256, dtype=np.uint16)
    table[65:91] += 32
    table[list(separators)] = _SEPARATOR
    return table


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` and where each text begins (and the last one ends); a null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def blocks(ends: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` bytes together; a longer text stands alone."""
    first, n = 0, len(ends) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, last
        first = last


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, _U)
            row[0] = 1
            _powers[i] = np.multiply.accumulate(row)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def run_hashes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each position in ``first`` up to the next; separators at an end don't count."""
    if not len(first):
        return np.empty(0, _U)
    power, inverse = powers(len(data))
    return mix(np.add.reduceat(_SYMBOLS[data] * power, first) * inverse[first])


def word_hashes(data: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and where each text's words begin (and the last one's end)."""
    folded = letters[data]
    inside = folded != _SEPARATOR
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = ends[:-1][np.diff(ends) > 0]
    begins[starts] = inside[starts]
    first = np.flatnonzero(begins)
    return run_hashes(folded, first), np.searchsorted(first, ends)


def lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list per row: ``values`` cut at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values, kind))
