"""Passages of fifty words or more that other documents hold too, word for word or nearly.

Hash functions order a text's five-word shingles.  The least shingle of a run stays
the least while the run grows up to the next smaller one on either side, so a Cartesian
tree over the shingles groups all long runs into a few compact windows, one per tree
node, whose runs share the node's min-hash.  Two documents that share a passage have
windows with the same min-hash in it, whatever stands around the passage.

Each window carries a sketch of the words around its least shingle, two bits a word.
Windows with the same min-hash meet in the shuffle and are grouped by hashes over
intervals of these words, so that all that share an interval find each other in one sort,
however many there are and whatever else shares the min-hash.  Windows left over are
grouped again with each word in turn left out, which finds passages that differ by a word
changed, put in or missing.  The sketches then verify how far the passage goes, and the
intervals found under all hash functions are joined into passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.words import SHINGLE_WORDS, hashed_words, in_slices, mix, remembered

LEAST_WORDS = 50
FUNCTIONS = 3
#: Words in a sketch to each side of the least shingle.
SIDE = LEAST_WORDS - SHINGLE_WORDS + 1
#: Intervals of equal words begin at every fifth word, so they may be four words shorter than a passage.
STEP = 5
INTERVAL = LEAST_WORDS - SHINGLE_WORDS - STEP + 1
#: The same for intervals with one word left out, and for the equal words next to the shingle that these need.
EDIT_STEP = 8
EDIT_INTERVAL = LEAST_WORDS - SHINGLE_WORDS - EDIT_STEP
SEED = LEAST_WORDS // 2 - SHINGLE_WORDS - STEP + 1
#: A passage goes on past an edit if so many equal words follow it.
WORDS_PAST_EDIT = 6
#: Windows compared at once, and hashes of intervals sorted at once.
TOGETHER = 60_000
KEYS_AT_ONCE = 2_000_000

_FUNCTION = np.uint64(0xC2B2AE3D27D4EB4F)
_FUNCTION_STEPS = np.arange(1, FUNCTIONS + 1, dtype=np.uint64) * _FUNCTION
_HIDDEN = np.uint64(2**64 - 1)
_NO_ID = -(2**63)
_SKETCH_BYTES = SIDE // 2 + 1
_CODES = mix(np.arange(1, 4 * (2 * SIDE + 2) + 1, dtype=np.uint64) * _FUNCTION).reshape(-1, 4)
_SCHEMA = "min_hash long, doc_id long, center int, sketch binary, before int, after int, other_id long, settled boolean"
_COLUMNS = ["min_hash", "doc_id", "center", "sketch", "before", "after", "other_id", "settled"]


def compact_windows(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the Cartesian tree whose windows are at least so wide: position, first and last position.

    ``hashes`` of several texts follow one another; ``owner`` numbers the texts.
    The nearest smaller neighbours of such a node head wide windows themselves, so
    the tree is built over the minima of all runs of that width alone.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3
    bits = np.uint64(int(len(hashes)).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n])
    least = np.unique(least[owner[:n] == owner[width - 1 :]])
    nodes = np.sort((least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
    nodes = nodes[hashes[nodes] != _HIDDEN]
    ends = np.searchsorted(owner, owner[nodes], side="right") - 1
    first, last = np.searchsorted(owner, owner[nodes]), ends.copy()
    path: list[int] = []  # the tree's right edge: nodes still waiting for a smaller one
    values, texts, places = hashes[nodes].tolist(), owner[nodes].tolist(), nodes.tolist()
    for i, value in enumerate(values):
        if path and texts[path[-1]] != texts[i]:
            path.clear()
        while path and values[path[-1]] > value:
            last[path.pop()] = places[i] - 1
        if path:
            first[i] = places[path[-1]] + 1
        path.append(i)
    return nodes, first, last


def _sketches(words: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Two bits for each word around the shingles ``at``, then how many words of the text follow, up to ``SIDE``.

    ``low`` and ``high`` bound the text; places beyond it get bits that differ from one window to the next.
    """
    places = at[:, None] + np.concatenate([np.arange(-SIDE, 0), np.arange(SIDE) + SHINGLE_WORDS])
    inside = (places >= low[:, None]) & (places < high[:, None])
    beyond = mix(words[low] + at.astype(np.uint64) * _FUNCTION)[:, None] + places.astype(np.uint64)
    bits = (np.where(inside, words[np.where(inside, places, 0)], mix(beyond)) >> np.uint64(62)).astype(np.uint8)
    packed = bits[:, ::4] | bits[:, 1::4] << 2 | bits[:, 2::4] << 4 | bits[:, 3::4] << 6
    room = np.minimum(high - at - SHINGLE_WORDS, SIDE).astype(np.uint8)
    return np.concatenate([packed, room[:, None]], axis=1)


class _Windows:
    """Columns of windows as arrays."""

    def __init__(self, *columns: np.ndarray):
        self.key, self.id, self.center, self.sketch, self.before, self.after, self.other = columns

    @classmethod
    def new(cls, key: np.ndarray, ids: np.ndarray, center: np.ndarray, sketch: np.ndarray) -> _Windows:
        none = np.zeros(len(key), np.int32)
        return cls(key, ids, center, sketch, none, none, np.zeros(len(key), np.int64))

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> _Windows:
        key, ids, center, sketch, before, after, other = batch.columns[:7]
        rows = np.frombuffer(b"".join(sketch.to_pylist()), np.uint8).reshape(-1, _SKETCH_BYTES)
        return cls(key.to_numpy(), ids.to_numpy(), center.to_numpy(), rows, before.to_numpy(), after.to_numpy(), other.to_numpy())

    @classmethod
    def joined(cls, parts: list[_Windows]) -> _Windows:
        return cls(*(np.concatenate(x) for x in zip(*(p.columns() for p in parts), strict=True)))

    def columns(self) -> list[np.ndarray]:
        return [self.key, self.id, self.center, self.sketch, self.before, self.after, self.other]

    def take(self, rows: np.ndarray | slice) -> _Windows:
        return _Windows(*(c[rows] for c in self.columns()))

    def batch(self, settled: np.ndarray) -> pa.RecordBatch:
        ends = np.arange(len(self.key) + 1, dtype=np.int32) * _SKETCH_BYTES
        data = pa.py_buffer(np.ascontiguousarray(self.sketch).tobytes())
        sketch = pa.Array.from_buffers(pa.binary(), len(self.key), [None, pa.py_buffer(ends.tobytes()), data])
        rest = [pa.array(c) for c in (self.before, self.after, self.other, settled)]
        return pa.record_batch([pa.array(self.key), pa.array(self.id), pa.array(self.center), sketch, *rest], _COLUMNS)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[_Windows]:
    hashes = remembered()
    width = LEAST_WORDS - SHINGLE_WORDS + 1
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, texts in in_slices(x.as_py() for x in batch.column(1)):
            words, starts = hashed_words(texts, hashes)
            n = len(words) - SHINGLE_WORDS + 1
            if n < width:
                continue
            text = np.repeat(np.arange(len(texts)), np.diff(starts))
            joined = np.zeros(n, dtype=np.uint64)
            for j in range(SHINGLE_WORDS):
                joined = mix(joined + words[j : j + n])
            inside = text[:n] == text[SHINGLE_WORDS - 1 :]
            at, shingle, owner = np.flatnonzero(inside), joined[inside], text[:n][inside]
            again = np.zeros(len(shingle), dtype=bool)
            again[1:] = (shingle[1:] == shingle[:-1]) & (owner[1:] == owner[:-1])  # one word over and over
            for function in range(FUNCTIONS):
                ranked = mix(shingle + _FUNCTION_STEPS[function])
                ranked[again] = _HIDDEN
                nodes = compact_windows(ranked, owner, width)[0]
                places, texts_of = at[nodes], owner[nodes]
                sketches = _sketches(words, places, starts[texts_of], starts[texts_of + 1])
                key = (ranked[nodes] + np.uint64(function)).view(np.int64)
                yield _Windows.new(key, ids[texts_of + first], (places - starts[texts_of]).astype(np.int32), sketches)


def _codes(sketch: np.ndarray) -> np.ndarray:
    packed = sketch[:, :-1]
    return np.stack([packed >> shift & 3 for shift in (0, 2, 4, 6)], axis=2).reshape(len(packed), 2 * SIDE)


def _sums(codes: np.ndarray, moved: int = 0) -> np.ndarray:
    """Running sums of hashed words and places, as if every word stood ``moved`` places on."""
    sums = np.zeros((len(codes), 2 * SIDE + 1), np.uint64)
    np.cumsum(_CODES[np.arange(2 * SIDE) + 1 + moved, codes], axis=1, out=sums[:, 1:])
    return sums


def _interval_keys(codes: np.ndarray, base: np.ndarray, starts: range, length: int) -> np.ndarray:
    """Hashes of the intervals of so many words from each of ``starts``, one row per start."""
    first = np.array(starts)
    keys = np.empty((len(first), len(codes)), np.uint64)
    for at in range(0, len(codes), TOGETHER):
        sums = _sums(codes[at : at + TOGETHER])
        keys[:, at : at + TOGETHER] = (sums[:, first + length] - sums[:, first]).T + base[at : at + TOGETHER]
    return keys


def _partners(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row another with its key but not its id (or itself), and which rows are the first with their key."""
    order = np.lexsort((ids, keys)) if np.any(ids[1:] < ids[:-1]) else np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(keys)))
    first, last = np.repeat(order[starts], sizes), np.repeat(order[starts + sizes - 1], sizes)
    partner, leads = np.arange(len(keys)), np.zeros(len(keys), bool)
    partner[order] = np.where(ids[first] != ids[order], first, np.where(ids[last] != ids[order], last, order))
    leads[order[starts]] = True
    return partner, leads


def _reach(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal words from the shingle outward; those past one edit as well; and the words of ``a`` that these span."""
    leading = lambda same: np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))
    exact = leading(a == b)
    equal, span = exact.copy(), exact.copy()
    steps = exact[:, None] + np.arange(SIDE)
    for skip_a, skip_b in ((1, 1), (1, 0), (0, 1)):
        at_a, at_b = steps + skip_a, steps + skip_b
        within = np.maximum(at_a, at_b) < SIDE
        same = within & (np.take_along_axis(a, np.minimum(at_a, SIDE - 1), 1) == np.take_along_axis(b, np.minimum(at_b, SIDE - 1), 1))
        past = leading(same)
        better = (past >= WORDS_PAST_EDIT) & (exact + past > equal)
        equal, span = np.where(better, exact + past, equal), np.where(better, exact + past + skip_a, span)
    return exact, equal, span


def _note(rows: _Windows, codes: np.ndarray, own: np.ndarray, partner: np.ndarray) -> None:
    """Keep the passage that windows share with their partners, if it is long enough and longer than what they have."""
    for at in range(0, len(own), TOGETHER):
        _note_some(rows, codes, own[at : at + TOGETHER], partner[at : at + TOGETHER])


def _note_some(rows: _Windows, codes: np.ndarray, own: np.ndarray, partner: np.ndarray) -> None:
    a, b = codes[own], codes[partner]
    after, after_all, after_span = _reach(a[:, SIDE:], b[:, SIDE:])
    before, before_all, before_span = _reach(a[:, SIDE - 1 :: -1], b[:, SIDE - 1 :: -1])
    forward = after_all + before >= after + before_all
    equal = np.where(forward, after_all + before, after + before_all) + SHINGLE_WORDS
    edited = equal > after + before + SHINGLE_WORDS
    left, right = np.where(forward, before, before_span), np.where(forward, after_span, after)
    left, right = np.minimum(left, rows.center[own]), np.minimum(right, rows.sketch[own, -1]) + SHINGLE_WORDS
    enough = (equal >= np.where(edited, LEAST_WORDS - 1, INTERVAL + SHINGLE_WORDS)) & (left + right > rows.before[own] + rows.after[own])
    enough = np.flatnonzero(enough)
    enough = enough[np.argsort((left + right)[enough], kind="stable")]  # of several for one window the longest comes last
    at = own[enough]
    rows.before[at], rows.after[at], rows.other[at] = left[enough], right[enough], rows.id[partner[enough]]


def _keys_but_one_word(codes: np.ndarray, base: np.ndarray, start: int) -> Iterator[np.ndarray]:
    """Hashes of the interval from ``start``: whole, then with each word left out and those past it moved closer."""
    still, closer, later = _sums(codes), _sums(codes, -1), _sums(codes, 1)
    end = start + EDIT_INTERVAL
    yield base + still[:, end] - still[:, start]
    for gap in range(SIDE, end + 1):
        yield base + still[:, gap] - still[:, start] + closer[:, end + 1] - closer[:, gap + 1]
    for gap in range(start - 1, SIDE):
        yield base + later[:, gap] - later[:, start - 1] + still[:, end] - still[:, gap + 1]


def _edited(rows: _Windows, codes: np.ndarray, base: np.ndarray) -> None:
    """Match windows whose words are equal but for one that is changed, put in or left out."""
    n = len(codes)
    turns = np.uint64(n * EDIT_INTERVAL // KEYS_AT_ONCE + 1)
    for start in [*range(SIDE - EDIT_INTERVAL - EDIT_STEP + 1, SIDE, EDIT_STEP), SIDE]:
        for turn in range(int(turns)):
            found = [(np.flatnonzero(k % turns == turn), k) for k in _keys_but_one_word(codes, base, start)]
            own, keys = np.concatenate([at for at, _ in found]), np.concatenate([k[at] for at, k in found])
            partner = own[_partners(keys, rows.id[own])[0]]
            met = np.unique((own * n + partner)[rows.id[own] != rows.id[partner]])
            _note(rows, codes, met // n, met % n)


def _match(rows: _Windows, edits: bool) -> np.ndarray:
    """Note with each window what it shares with others; returns which may leave, as others stand for them.

    Rows come in order of min-hash and document.
    """
    settled = np.zeros(len(rows.key), bool)
    starts = np.flatnonzero(np.append(True, rows.key[1:] != rows.key[:-1]))
    ends = np.append(starts[1:], len(rows.key))
    shared = np.flatnonzero(np.repeat(rows.id[starts] != rows.id[ends - 1], ends - starts))
    if not len(shared):
        return settled
    some = rows.take(shared)
    codes, base = _codes(some.sketch), mix(some.key.view(np.uint64))
    leads, compared = np.zeros(len(shared), bool), np.arange(len(shared))
    for keys in _interval_keys(codes, base, range(1, SIDE + 1, STEP), INTERVAL):
        partner, first = _partners(keys, some.id)
        leads |= first
        own = np.flatnonzero((partner != np.arange(len(partner))) & (partner != compared))
        _note(some, codes, own, partner[own])
        compared[own] = partner[own]
    if edits:
        hopeful = np.zeros(len(shared), bool)
        alone = some.before + some.after == 0
        for keys in _interval_keys(codes, base, range(SIDE - SEED, SIDE + STEP, STEP), SEED):
            partner, _ = _partners(keys, some.id)
            wanted = np.isin(keys, keys[alone & (partner != np.arange(len(partner)))])
            hopeful |= wanted & (alone | leads)
        at = np.flatnonzero(hopeful)
        if len(at):
            near = some.take(at)
            _edited(near, codes[at], base[at])
            some.before[at], some.after[at], some.other[at] = near.before, near.after, near.other
    for name in ("before", "after", "other"):
        column = getattr(rows, name).copy()
        column[shared] = getattr(some, name)
        setattr(rows, name, column)
    settled[shared] = (some.before + some.after > 0) & ~leads
    return settled


def _found_nearby(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of the texts; of copies within a stretch of the table, one stands for all in what follows."""
    held, n = [], 0

    def matched() -> pa.RecordBatch:
        rows = _Windows.joined(held)
        rows = rows.take(np.lexsort((rows.id, rows.key)))
        return rows.batch(_match(rows, edits=False))

    for windows in _windows(batches):
        held.append(windows)
        n += len(windows.key)
        if n >= TOGETHER:
            yield matched()
            held, n = [], 0
    if n:
        yield matched()


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match all windows with the same min-hash; rows come in order of min-hash and document."""
    held, n, limit = [], 0, TOGETHER
    for batch in batches:
        live = batch.filter(pc.invert(batch.column("settled")))
        if live.num_rows < batch.num_rows:
            yield batch.filter(pc.and_(batch.column("settled"), pc.greater(batch.column("after"), 0)))
        if not live.num_rows:
            continue
        held.append(_Windows.read(live))
        n += live.num_rows
        if n < limit:
            continue
        rows = _Windows.joined(held)
        cut = int(np.searchsorted(rows.key, rows.key[-1]))
        if cut:
            yield _passages(rows.take(slice(0, cut)))
            rows = rows.take(slice(cut, None))
        else:  # one min-hash fills the memory: let copies leave, and wait for as many again
            settled = _match(rows, edits=False)
            yield rows.take(settled).batch(np.ones(int(settled.sum()), bool))
            rows = rows.take(~settled)
        held, n = [rows], len(rows.key)
        limit = max(TOGETHER, 2 * n)
    if n:
        yield _passages(_Windows.joined(held))


def _passages(rows: _Windows) -> pa.RecordBatch:
    _match(rows, edits=True)
    found = rows.take(rows.after > 0)
    return found.batch(np.ones(len(found.key), bool))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that other documents hold too: ``doc_id``, ``first_word``, ``end_word``, ``other_id``.

    Words are counted from 0, leaving out those of punctuation alone; the end is
    exclusive, and each passage names one other document that has some of it.
    Every passage of fifty words or more that two documents hold word for word is found,
    and some from 46 words on.  One word for every fifty may be changed, put in or left
    out, which keeps the similarity of the five-word shingles at 0.8 or more; such passages
    are found unless the edits hit the min-hashes of all functions.  ``docs`` has ``doc_id`` and ``text``; other columns are
    ignored.  Null, empty and short texts have no passage.  Rows that repeat a
    ``doc_id`` are one document, and so are those without.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    route = F.when(F.col("settled"), F.xxhash64("doc_id", "center")).otherwise(F.col("min_hash"))
    own = texts.mapInArrow(_found_nearby, _SCHEMA).withColumn("sketch", F.when(~F.col("settled"), F.col("sketch")))
    met = own.repartition(route).sortWithinPartitions("min_hash", "doc_id").mapInArrow(_meet, _SCHEMA)
    found = met.select(
        "doc_id", F.greatest(F.lit(0), F.col("center") - F.col("before")).alias("first_word"), (F.col("center") + F.col("after")).alias("end_word"), "other_id"
    )
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "end_word", "other_id")
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_word") <= reached, 0).otherwise(1)
    no_id = lambda name: F.when(F.col(name) != _NO_ID, F.col(name)).alias(name)
    return (
        found.withColumn("begins", begins)
        .withColumn("passage", F.sum("begins").over(in_order))
        .groupBy("doc_id", "passage")
        .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), F.min("other_id").alias("other_id"))
        .select(no_id("doc_id"), "first_word", "end_word", no_id("other_id"))
    )
