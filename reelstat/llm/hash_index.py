"""A minimal perfect hash over 64-bit keys, with one fingerprint and one value per key.

Keys hash into a bit array.  Those that have a place to themselves stay there;
the others go on to the next, smaller array.  A key's number is the count of bits
set before its own, so the index takes a few bits per key besides its arrays.
"""

from __future__ import annotations

import numpy as np

from reelstat.llm.words import mix

#: Places per remaining key in each array.
ROOM = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)


class HashIndex:
    """Fingerprints and values by key.  Keys that were not indexed are told apart by their fingerprint."""

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, values: np.ndarray) -> None:
        self.levels, self.fingerprints, self.values = levels, fingerprints, values
        self.before = []
        total = 0
        for bits in levels:
            count = np.cumsum(bits, dtype=np.int64)
            self.before.append(total + count - bits)
            total += int(count[-1])

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray, values: np.ndarray) -> HashIndex:
        """Index distinct keys."""
        levels, left = [], keys
        while len(left):
            size = max(8, ROOM * len(left))
            places = _places(left, len(levels), size)
            taken = np.bincount(places, minlength=size)
            levels.append((taken == 1).astype(np.uint8))
            left = left[taken[places] != 1]
        index = cls(levels, fingerprints, values)
        order = np.argsort(index.numbers(keys))
        index.fingerprints, index.values = fingerprints[order], values[order]
        return index

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for a key that was not indexed."""
        found = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            places = _places(keys[open_], level, len(bits))
            here = bits[places] == 1
            found[open_[here]] = self.before[level][places[here]]
            open_ = open_[~here]
        return found

    def probe(self, keys: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are indexed, and the values of those."""
        at = self.numbers(keys)
        known = at >= 0
        known[known] = self.fingerprints[at[known]] == fingerprints[known]
        return known, self.values[at[known]]

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), len(self.values), *(len(b) for b in self.levels)], dtype="<i8")
        return b"".join([sizes.tobytes(), *(np.packbits(b).tobytes() for b in self.levels), self.fingerprints.astype("<u4").tobytes(), self.values.astype("<i8").tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> HashIndex:
        n_levels, n = np.frombuffer(data, "<i8", 2)
        sizes = np.frombuffer(data, "<i8", n_levels, 16)
        at, levels = 16 + 8 * int(n_levels), []
        for size in sizes:
            packed = np.frombuffer(data, np.uint8, (int(size) + 7) // 8, at)
            levels.append(np.unpackbits(packed, count=int(size)))
            at += len(packed)
        return cls(levels, np.frombuffer(data, "<u4", n, at), np.frombuffer(data, "<i8", n, at + 4 * int(n)))
