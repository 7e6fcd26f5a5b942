"""Fill sequences with documents by their lengths alone.

How many documents there are of each length is all that decides how well they
can be packed.  The counts are explained by patterns, sets of a few lengths that
fill a sequence exactly: a non-negative least-squares fit tells how often to use
each.  What the patterns leave over is packed best fit, longest first.  All work
here depends on the number of lengths, never on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

#: Two lengths of a pattern of three or four differ by a multiple of so much, which bounds the number of patterns.
TRIPLE_STEP, QUAD_STEP = 16, 64
FIT_ROUNDS = 200


def full_patterns(present: np.ndarray, length: int) -> np.ndarray:
    """Patterns of one to four of the lengths ``present`` that add up to ``length``, one per row, padded with 0."""
    found = [np.array([[length, 0, 0, 0]])]
    half = np.arange(1, length // 2 + 1)
    found.append(np.column_stack([length - half, half, np.zeros((len(half), 2), int)]))
    for step, depth in ((TRIPLE_STEP, 3), (QUAD_STEP, 4)):
        last = np.arange(1, length // depth + 1)
        longer = [last[:, None] + np.arange(0, length, step)]
        if depth == 4:
            longer = [longer[0][:, :, None], longer[0][:, :, None] + np.arange(0, length, step)]
        parts = np.broadcast_arrays(last.reshape(-1, *[1] * (depth - 2)), *longer)
        rest = length - sum(parts)
        kept = rest >= parts[-1]
        columns = [rest[kept], *[part[kept] for part in parts[::-1]]]
        found.append(np.column_stack([*columns, *[np.zeros(kept.sum(), int)] * (4 - depth)]))
    patterns = np.concatenate(found)
    is_present = np.zeros(length + 1, bool)
    is_present[present] = is_present[0] = True
    return patterns[is_present[patterns].all(axis=1)]


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """How often to use each pattern so that the lengths used come closest to ``histogram``.

    Least squares over counts that are never negative, by multiplicative steps:
    each count grows while its lengths are used too seldom and shrinks otherwise.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    aim = wanted[patterns].sum(axis=1)
    counts = np.full(len(patterns), wanted.sum() / max(patterns.astype(bool).sum(), 1))
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), np.repeat(counts, patterns.shape[1]), len(histogram))
        used[0] = 0
        counts *= aim / np.maximum(used[patterns].sum(axis=1), 1e-12)
    return counts


def _rounded(patterns: np.ndarray, counts: np.ndarray, left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Whole counts whose errors carry over to the next pattern, within what is ``left`` of each length."""
    whole = np.diff(np.floor(np.cumsum(counts) + 0.5), prepend=0).astype(np.int64)
    chosen = []
    for place in np.flatnonzero(whole):
        pattern = tuple(int(size) for size in patterns[place] if size)
        count = min(int(whole[place]), *[int(left[size]) // pattern.count(size) for size in pattern])
        if count > 0:
            for size in pattern:
                left[size] -= count
            chosen.append((pattern, count))
    return chosen


def _best_fit(left: np.ndarray, length: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack what is ``left`` longest first, each length into the fullest sequences that can take it."""
    gaps: dict[int, dict[tuple[int, ...], int]] = {}
    sizes: list[int] = []

    def put(pattern: tuple[int, ...], count: int, gap: int) -> None:
        if gap not in gaps:
            gaps[gap] = {}
            insort(sizes, gap)
        gaps[gap][pattern] = gaps[gap].get(pattern, 0) + count

    for size in range(length, 0, -1):
        count = int(left[size])
        while count:
            place = bisect_left(sizes, size)
            if place == len(sizes):
                each = length // size
                if count >= each:
                    put((size,) * each, count // each, length - each * size)
                if count % each:
                    put((size,) * (count % each), 1, length - count % each * size)
                break
            gap = sizes[place]
            pattern, there = gaps[gap].popitem()
            taken = min(count, there)
            if taken < there:
                gaps[gap][pattern] = there - taken
            elif not gaps[gap]:
                del gaps[gap], sizes[place]
            put((*pattern, size), taken, gap - size)
            count -= taken
    return [found for patterns in gaps.values() for found in patterns.items()]


@dataclass(frozen=True)
class Plan:
    """Where documents go: those of one length, numbered from 0, fill its slots one after the other.

    A slot takes documents from number ``first`` on to the same ``offset`` of
    consecutive sequences, until the length's next slot begins.
    """

    keys: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int

    @staticmethod
    def key(size: np.ndarray, number: np.ndarray) -> np.ndarray:
        return (np.asarray(size, np.int64) << 48) + number

    def places(self, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and offset of the documents with these lengths and numbers."""
        key = self.key(size, number)
        slot = np.searchsorted(self.keys, key, "right") - 1
        return self.sequence[slot] + key - self.keys[slot], self.offset[slot]


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Places for ``histogram[n]`` documents of each length n; the last length is that of a sequence."""
    length, left = len(histogram) - 1, histogram.copy()
    patterns = full_patterns(np.flatnonzero(left), length)
    chosen = _rounded(patterns, fit_counts(patterns, left), left) if len(patterns) else []
    chosen += _best_fit(left, length)
    used, slots, sequence = np.zeros(length + 1, np.int64), [], 0
    for pattern, count in chosen:
        offset = 0
        for size in pattern:
            slots.append((size, int(used[size]), sequence, offset))
            used[size] += count
            offset += size
        sequence += count
    size, first, sequences, offset = np.array(slots, np.int64).reshape(-1, 4).T
    keys = Plan.key(size, first)
    order = np.argsort(keys)
    return Plan(keys[order], sequences[order], offset[order], sequence)
