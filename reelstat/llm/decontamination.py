"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, units after a number, and capitalised words
inside a sentence turn into placeholders.  Hashes of five template words in a row
link documents to benchmark items.  A link counts if enough of the item's windows
lie together in the document and if each value of the item stands for one value
throughout the document's version.  A capital that opens a sentence may begin a
name or not, so texts are compared both ways.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.words import SHINGLE_WORDS, WordHashes, hashed_words, in_slices, normal_word, remembered, shingles

SIMILARITY = 0.8
#: Characters of benchmark text sent to the workers at once; a larger benchmark takes several passes over the documents.
BLOCK_CHARS = 50_000_000
#: A few words put in or left out don't end a match.
SHIFT = 3

UNITS = frozenset(
    "mm cm m km in ft yd mi mile miles g kg mg lb lbs oz ton tons ml l liter liters litre litres s sec second seconds min minute minutes "
    "h hour hours day days week weeks month months year years dollar dollars euro euros cent cents usd eur percent degrees kmh mph w kw v hz".split()
)

_NUMBER = re.compile(r"[0-9]+(?:[a-z]{1,3})?")
_NAME, _SENTENCE_END, _IS_NUMBER, _IS_UNIT = 1, 2, 4, 8
_FLAGS = np.uint64(15)
_PLACEHOLDERS = {"number": np.uint64(16), "unit": np.uint64(32), "name": np.uint64(48)}


class TemplateWords(WordHashes):
    """Word hashes whose low four bits say what the word may stand for."""

    def value(self, word: str) -> int:
        normal = normal_word(word)
        if not normal:
            return 0
        core = word.strip("\"'([{<*#%$&!|-")
        flags = _NAME * (core[:1].isupper() and core[1:] == core[1:].lower())
        flags |= _SENTENCE_END * (word.rstrip("\"')]}*#%$&|")[-1:] in (".", "!", "?", ":"))
        flags |= _IS_NUMBER * bool(_NUMBER.fullmatch(normal)) | _IS_UNIT * (normal in UNITS)
        return (xxhash.xxh3_64_intdigest(normal) | 64) & ~15 | flags


def templates(words: np.ndarray, starts: np.ndarray, openers: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Template words, and which of them are placeholders; with ``openers``, words that open a sentence count as names too."""
    is_ = lambda flag: (words & np.uint64(flag)) != 0
    after = lambda values, first: np.concatenate([[first], values[:-1]]) if len(values) else values
    begins = np.zeros(len(words), dtype=bool)
    begins[starts[:-1][np.diff(starts) > 0]] = True
    number = is_(_IS_NUMBER)
    unit = is_(_IS_UNIT) & after(number, False) & ~begins & ~number
    name = is_(_NAME) & ~number & ~unit
    if not openers:
        name &= ~after(is_(_SENTENCE_END), True) & ~begins
    made = words & ~_FLAGS
    for kind, where in (("number", number), ("unit", unit), ("name", name)):
        made[where] = _PLACEHOLDERS[kind]
    return made, number | unit | name


class TemplateWindows:
    """Template windows of benchmark items, for looking up those of documents."""

    FILTER_BITS = 24

    def __init__(self, words: np.ndarray, starts: np.ndarray, openers: bool) -> None:
        self.words, self.starts, self.openers = words, starts, openers
        made, self.slots = templates(words, starts, openers)
        windows, owner = shingles(made, starts)
        first = np.searchsorted(owner, np.arange(len(starts) - 1))
        self.sizes = np.bincount(owner, minlength=len(starts) - 1)
        order = np.argsort(windows, kind="stable")
        self.windows, self.owner = windows[order], owner[order]
        self.position = (np.arange(len(windows)) - first[owner])[order]
        self.known = np.zeros(2**self.FILTER_BITS, dtype=bool)
        self.known[self._short(windows)] = True

    def _short(self, windows: np.ndarray) -> np.ndarray:
        return (windows >> np.uint64(64 - self.FILTER_BITS)).astype(np.int64)

    def leaks(self, words: np.ndarray, starts: np.ndarray, least: float) -> Iterator[tuple[int, int, float, bool]]:
        """Text number, item number, share of the item's windows found, and whether all values are the item's own."""
        made, _ = templates(words, starts, self.openers)
        windows, owner = shingles(made, starts)
        at = np.flatnonzero(self.known[self._short(windows)])
        low, high = (np.searchsorted(self.windows, windows[at], side=s) for s in ("left", "right"))
        times = high - low
        hit = np.repeat(at, times)
        match = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        if not len(hit):
            return
        first = np.searchsorted(owner, np.arange(len(starts) - 1))
        text, place = owner[hit], hit - first[owner[hit]]
        item, wanted = self.owner[match], self.position[match]
        order = np.lexsort((place - wanted, item, text))
        text, place, item, wanted = text[order], place[order], item[order], wanted[order]
        edges = np.flatnonzero(np.diff(text) | np.diff(item)) + 1
        for a, b in zip([0, *edges], [*edges, len(text)], strict=True):
            if b - a < least * self.sizes[item[a]]:
                continue
            found = self._best(words[starts[text[a]] : starts[text[a] + 1]], item[a], place[a:b], wanted[a:b], least)
            if found:
                yield int(text[a]), int(item[a]), *found

    def _best(self, words: np.ndarray, item: int, place: np.ndarray, wanted: np.ndarray, least: float) -> tuple[float, bool] | None:
        """The best match of one item within one text; windows that lie together have nearly the same shift."""
        shift, size = place - wanted, int(self.sizes[item])
        own = self.words[self.starts[item] : self.starts[item + 1]]
        slots = self.slots[self.starts[item] : self.starts[item + 1]]
        best = None
        for s in np.unique(shift):
            near = slice(np.searchsorted(shift, s), np.searchsorted(shift, s + SHIFT, side="right"))
            share = len(np.unique(wanted[near])) / size
            if share < least or (best and share <= best[0]):
                continue
            # a series of values also matches itself a few words on: each window counts at one place, at the most common shift if it can
            _, group, times = np.unique(shift[near], return_inverse=True, return_counts=True)
            order = np.lexsort((-times[group], wanted[near]))
            chosen = order[np.unique(wanted[near][order], return_index=True)[1]]
            steps = np.arange(min(SHINGLE_WORDS, len(own)))
            theirs = (place[near][chosen][:, None] + steps).ravel()
            ours = (wanted[near][chosen][:, None] + steps).ravel()
            filled = slots[ours]
            pairs = np.unique(np.stack([own[ours[filled]], words[theirs[filled]]]) & ~_FLAGS, axis=1)
            if len(np.unique(pairs[0])) == pairs.shape[1]:  # no value stands for two
                best = (share, bool((pairs[0] == pairs[1]).all()))
        return best


class Benchmark:
    """Benchmark items, with words that open a sentence taken as they are and as names."""

    def __init__(self, item_ids: list[int | None], texts: list[str]) -> None:
        self.item_ids = item_ids
        words, starts = hashed_words(texts, TemplateWords())
        self.readings = [TemplateWindows(words, starts, openers) for openers in (False, True)]

    def leaks(self, texts: list[str], hashes: TemplateWords, least: float) -> Iterator[tuple[int, int | None, float, bool]]:
        """Text number, item id, share of the item's windows found, and whether all values are the item's own."""
        words, starts = hashed_words(texts, hashes)
        best: dict[tuple[int, int], tuple[float, bool]] = {}
        for reading in self.readings:
            for text, item, *found in reading.leaks(words, starts, least):
                best[text, item] = max(best.get((text, item), (0.0, False)), tuple(found))
        for (text, item), found in best.items():
            yield text, self.item_ids[item], *found


def _search(benchmark: Benchmark, least: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = remembered(TemplateWords)
        for batch in batches:
            for first, texts in in_slices(t.as_py() for t in batch.column(1)):
                found = list(benchmark.leaks(texts, hashes, least))
                if found:
                    at, *columns = zip(*found, strict=True)
                    ids = batch.column(0).take(pa.array(at) if not first else pa.array([first + i for i in at]))
                    kinds = (pa.int64(), pa.float64(), pa.bool_())
                    yield pa.record_batch([ids, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "item_id", "similarity", "same_values"])

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``similarity``, ``same_values``.

    ``similarity`` is the share of the item's template windows that lie together in
    the document; ``same_values`` is false for a question asked with other values.
    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are ignored.  Null and empty texts match nothing, an item of
    fewer than five words matches only a document of the same words.  Rows that
    repeat an id are judged one by one.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        search = _search(Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows]), similarity)
        part = texts.mapInArrow(search, "doc_id long, item_id long, similarity double, same_values boolean")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Rows with a null ``doc_id`` stay; rows that repeat a ``doc_id`` go together.
    """
    leaks = benchmark_leaks(docs, benchmark, similarity).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_leaking"], "left_anti")
