"""Hashed words and word shingles of whole texts, as NumPy arrays.

A word is a run of characters without white space, lower-cased and stripped of
everything but letters and digits; runs with neither are skipped.  Each distinct
word is normalised and hashed once per Python worker and then looked up, so a
text costs little more than splitting it.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import xxhash

SHINGLE_WORDS = 5
#: Distinct words remembered by one Python worker; beyond it the memory starts afresh.
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 100
#: Characters turned into arrays at once, which bounds a worker's memory.
CHARS_AT_ONCE = 1_000_000

#: Each text counts as so many characters more, for what is kept of it whatever its length.
TEXT_COST = 300

_NOT_WORD = re.compile(r"[\W_]+")
_PAD = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def normal_word(word: str) -> str:
    return _NOT_WORD.sub("", word.lower())


class WordHashes(dict):
    """64-bit hashes by word as written; 0 where nothing but punctuation is left."""

    def __missing__(self, word: str) -> int:
        value = self.value(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = value
        return value

    def value(self, word: str) -> int:
        normal = normal_word(word)
        return (xxhash.xxh3_64_intdigest(normal) or 1) if normal else 0


@functools.lru_cache(maxsize=1)
def remembered(kind: type[dict] = WordHashes, *arguments: str) -> dict:
    """The memory of a Python worker, which serves many tasks and batches.

    A worker outlives its stage; when the next one asks for another kind, the old
    memory goes, so that a chain of jobs needs no more room than its largest.
    """
    return kind(*arguments)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_slices(texts: Iterable[str | None], max_chars: int = CHARS_AT_ONCE) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch of texts into runs of bounded length; yields each run with its first row."""
    first, run, chars = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        size = len(text) + TEXT_COST
        if run and chars + size > max_chars:
            yield first, run
            first, run, chars = i, [], 0
        run.append(text)
        chars += size
    if run:
        yield first, run


def hashed_words(texts: Sequence[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts one after another, and where each text begins (one more at the end)."""
    parts, starts = [], np.zeros(len(texts) + 1, dtype=np.int64)
    look_up = hashes.__getitem__
    for i, text in enumerate(texts):
        written = text.split()
        found = np.fromiter(map(look_up, written), dtype=np.uint64, count=len(written))
        found = found[found != 0]
        parts.append(found)
        starts[i + 1] = starts[i] + len(found)
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), starts


def shingles(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of five words within a text, with the text's number.

    A text of one to four words has one shingle, which holds them all; a text
    without words has none.
    """
    lengths = np.diff(starts)
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS))
    if len(short):
        missing = SHINGLE_WORDS - lengths[short]
        words = np.insert(words, np.repeat(starts[short + 1], missing), _PAD)
        lengths = lengths.copy()
        lengths[short] = SHINGLE_WORDS
    owner = np.repeat(np.arange(len(lengths)), lengths)
    n = len(words) - SHINGLE_WORDS + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = owner[:n] == owner[SHINGLE_WORDS - 1 :]
    joined = np.zeros(n, dtype=np.uint64)
    for j, step in enumerate(_STEPS):
        joined += mix(words[j : j + n] ^ step) * step
    return mix(joined[inside]), owner[:n][inside]
