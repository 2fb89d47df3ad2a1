"""Plan how to fill sequences from a histogram of document lengths.

The plan's size depends on the number of distinct lengths, which the sequence
length bounds, and not on the number of documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np

#: A pattern may leave so large a part of the sequence empty.
SLACK = 1 / 128
#: Second documents tried with each first one when looking for patterns of three.
TRIED = 12
STEPS = 400

#: (length, how many) of the documents in one sequence
Contents = tuple[tuple[int, int], ...]


def patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of one to three given lengths, 0 for none, that fill a sequence but for a small slack."""
    lengths = np.sort(lengths)
    least = capacity - int(capacity * SLACK)
    found = [(int(a), 0, 0) for a in lengths if a >= least]

    def largest(room: np.ndarray) -> np.ndarray:
        """The largest given length that fits each room, or 0."""
        at = np.searchsorted(lengths, room, side="right") - 1
        return np.where(at >= 0, lengths[np.maximum(at, 0)], 0)

    seconds = lengths[np.unique(np.linspace(0, len(lengths) - 1, TRIED).astype(int))] if len(lengths) else lengths
    for a in lengths:
        b = int(largest(np.array([capacity - a]))[0])
        if a >= b > 0 and a + b >= least:
            found.append((int(a), b, 0))
        tried = seconds[(seconds <= a) & (seconds < capacity - a)]
        third = largest(capacity - a - tried)
        found += [(int(a), int(b), int(c)) for b, c in zip(tried, third, strict=True) if 0 < c <= b and a + b + c >= least]
    return np.array(sorted(set(found)), dtype=np.int64).reshape(-1, 3)


def fit_repeats(rows: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts of the patterns that match the histogram best in the least-squares sense.

    Each step multiplies a count by wanted over made, which keeps it non-negative.
    """
    use = (rows > 0).astype(float)
    gather = lambda v: (v[rows] * use).sum(axis=1)
    wanted = gather(histogram)
    repeats = np.full(len(rows), 1.0)
    for _ in range(STEPS):
        made = np.bincount(rows.ravel(), (repeats[:, None] * use).ravel(), len(histogram))
        repeats *= wanted / np.maximum(gather(made), 1e-9)
    return repeats


def best_fit(left: Mapping[int, int], capacity: int) -> list[tuple[Contents, int]]:
    """Best-fit decreasing over counts: alike sequences are filled together, not one by one."""
    open_bins: dict[int, list[tuple[Contents, int]]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        n = left[length]
        for room in sorted(r for r in open_bins if r >= length):
            each, waiting = room // length, open_bins.pop(room)
            while waiting and n:
                contents, bins = waiting.pop()
                full = min(bins, n // each)
                if full:
                    open_bins[room - each * length].append(((*contents, (length, each)), full))
                rest, n = bins - full, n - full * each
                if rest and n:  # fewer than `each` are left: they share one sequence
                    open_bins[room - n * length].append(((*contents, (length, n)), 1))
                    rest, n = rest - 1, 0
                if rest:
                    waiting.append((contents, rest))
            if waiting:
                open_bins[room] += waiting
            if not n:
                break
        each = capacity // length
        if n // each:
            open_bins[capacity - each * length].append((((length, each),), n // each))
        if n % each:
            open_bins[capacity - n % each * length].append((((length, n % each),), 1))
    return [x for group in open_bins.values() for x in group]


def plan(histogram: Mapping[int, int], capacity: int) -> list[tuple[Contents, int]]:
    """What to put into each sequence, and how many sequences get the same, so that every document has a place."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    counts = np.zeros(capacity + 1)
    counts[lengths] = [histogram[int(n)] for n in lengths]
    rows = patterns(lengths, capacity)
    left, chosen = dict(histogram), []
    repeats = np.floor(fit_repeats(rows, counts) + 1e-6).astype(np.int64) if len(rows) else np.empty(0, np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        used = {int(n): int((rows[i] == n).sum()) for n in rows[i] if n}
        times = min(int(repeats[i]), *(left[n] // k for n, k in used.items()))
        if times > 0:
            chosen.append((tuple(used.items()), times))
            for n, k in used.items():
                left[n] -= k * times
    return chosen + best_fit({n: k for n, k in left.items() if k}, capacity)
