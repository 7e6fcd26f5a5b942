"""Hashes of a text's words and word windows, computed with numpy inside tasks.

A text is UTF-8 bytes and a word is a run of bytes that are not separators.
Every word gets a 64-bit polynomial hash of its bytes, and a window of words a
polynomial hash of its words' hashes, so equal word sequences have equal hashes
whatever separated their words, in every process and on every machine.  Two
different windows share a hash with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

import numpy as np

#: ASCII white space: 0x20 and 0x09 to 0x0D.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII characters that are neither digits nor lower-case letters.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Translation table that lower-cases A to Z.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at a time, which bounds the working arrays for long texts.
_SLICE = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, count: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, 1 << 14) * 2, base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:count]


def word_spans(data: bytes, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte offsets of every word."""
    is_word = np.ones(256, np.int8)
    is_word[list(separators)] = 0
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[np.frombuffer(data, np.uint8)]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: bytes, separators: bytes = WHITE_SPACE) -> np.ndarray:
    """The hash of every word of ``data``, in order."""
    starts, ends = word_spans(data, separators)
    raw = np.frombuffer(data, np.uint8)
    found = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _SLICE, "right")))
        part = raw[begin:ends[last - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _power_table(_BYTE_BASE, len(part)), out=total[1:])
        at = starts[first:last] - begin
        back = _power_table(pow(_BYTE_BASE, -1, 1 << 64), len(part))
        found[first:last] = (total[ends[first:last] - begin] - total[at]) * back[at]
        first = last
    return mix(found)


def growing_windows(words: np.ndarray, sizes: set[int]):
    """Yield ``(size, hashes)`` of all windows of each wanted size, smallest first.

    A window's hash is that of :func:`window_hashes`; sizes above the number of
    words yield nothing.
    """
    total = words.copy()
    for size in range(1, min(max(sizes, default=0), len(words)) + 1):
        if size > 1:
            total = total[:-1] * _WORD_BASE + words[size - 1:]
        if size in sizes:
            yield size, mix(total)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words; empty when there are fewer."""
    return next((found for _, found in growing_windows(words, {size})), np.empty(0, np.uint64))


def shingle_set(data: bytes, size: int, separators: bytes = WHITE_SPACE) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles.

    A text of fewer words has its whole word sequence as its only shingle, and
    a text without words has none.
    """
    words = word_hashes(data, separators)
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def covered_words(starts: np.ndarray, size: int | np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window that begins at one of ``starts``; ``size`` may differ by window."""
    change = np.zeros(count + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, count), -1)
    return np.cumsum(change[:count]) > 0
