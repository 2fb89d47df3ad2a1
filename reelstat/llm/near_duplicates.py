"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set of five-word shingles; a shingle that comes back
within the document weighs a little more.  Every shingle owns a region as wide as
its weight, and hashing throws darts at the regions.  The number of darts a
document needs depends on its total weight, not on its number of shingles times
the length of the signature.  The earliest dart of each coordinate makes the
signature; two documents agree on a coordinate with a probability equal to their
weighted Jaccard similarity.

Signatures are cut into bands, and documents that share a band are compared by their
signatures.  A search goes from document to document and looks only at those that it has
not reached, so a large group of copies costs little more than its size.  A band with more
documents than one task should hold is cut into parts, and every two parts meet in a task of
their own; no pair is left out.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import components
from reelstat.llm.hot_keys import look_up
from reelstat.llm.words import WordHashes, hashed_words, in_slices, mix, remembered, shingles

COORDINATES = 256
BAND_BYTES = 8
SIMILARITY = 0.8
#: Signatures of documents at the threshold show less than it by more than this once in twenty cases.
SLACK = 0.04
#: Documents in each part of a crowded band.
TOGETHER = 4000
#: Pairs of signatures held as arrays at once.
PAIRS_AT_ONCE = 100_000
#: Characters whose shingles are held as arrays at once.
CHARS_AT_ONCE = 300_000

_TURN = np.uint64(0x9E3779B97F4A7C15)
_CELL = np.uint64(0xD6E8FEB86659FD93)
_RANK_BITS = 40


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64 random bits."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n_sets: int, coordinates: int = COORDINATES) -> np.ndarray:
    """Signatures, one row of bytes per weighted set.

    ``elements`` are 64-bit hashes, ``owner`` the set each belongs to; an element
    occurs once per set.  Sets without elements get a row of zeros.
    """
    total = np.bincount(owner, weights, n_sets)
    # so many darts per set hit every coordinate but about one in eight sets' last one
    reach = coordinates * (np.log(coordinates) + 2) / np.maximum(total, 1e-12)
    cells = np.ceil(weights).astype(np.int64)
    cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    ids = mix(np.repeat(elements, cells) + cell.astype(np.uint64) * _CELL)
    owner = np.repeat(owner, cells)
    width = np.minimum(np.repeat(weights, cells) - cell, 1.0)
    rank, limit = np.zeros(len(ids)), reach[owner]
    best = np.full(n_sets * coordinates, np.iinfo(np.uint64).max, dtype=np.uint64)
    while len(ids):
        ids = mix(ids + _TURN)
        rank = rank - np.log(_unit(ids))
        flying = rank < limit
        ids, rank, limit, owner, width = ids[flying], rank[flying], limit[flying], owner[flying], width[flying]
        thrown = mix(ids ^ _CELL)
        place = owner * coordinates + (thrown % np.uint64(coordinates)).astype(np.int64)
        dart = ((rank / limit * 2.0**_RANK_BITS).astype(np.uint64) << np.uint64(64 - _RANK_BITS)) | (thrown >> np.uint64(_RANK_BITS))
        hit = _unit(mix(thrown)) <= width
        np.minimum.at(best, place[hit], dart[hit])
    named = (best & np.uint64(0xFF)).astype(np.uint8)
    named[best == np.iinfo(np.uint64).max] = 0
    return named.reshape(n_sets, coordinates)


def weighted_shingles(texts: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, with weight 1 + ln(times it occurs), and the text's number."""
    found, owner = shingles(*hashed_words(texts, hashes))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(found)))
    return found[first], 1 + np.log(times), owner[first]


def packed(signatures: np.ndarray) -> np.ndarray:
    """The lower half of every byte, two in one, which is enough to compare signatures."""
    return (signatures[:, ::2] & 0x0F) | (signatures[:, 1::2] << 4)


def estimated(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarities that packed signatures, as rows of 64-bit numbers, show for each other."""
    differ = a ^ b
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    differ &= np.uint64(0x1111111111111111)
    share = 1 - np.bitwise_count(differ).sum(axis=-1, dtype=np.int64) / COORDINATES
    return (share - 1 / 16) / (1 - 1 / 16)  # half a byte agrees by chance once in 16


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = remembered()
    for batch in batches:
        for first, texts in in_slices((x.as_py() for x in batch.column(1)), CHARS_AT_ONCE):
            elements, weights, owner = weighted_shingles(texts, hashes)
            signed = dart_signatures(elements, weights, owner, len(texts))
            worded = np.bincount(owner, minlength=len(texts)) > 0
            # without words, only the same text is a copy
            contents = [xxhash.xxh3_128_digest(row.tobytes() if w else text.strip().encode("utf-8", "surrogatepass")) for row, w, text in zip(signed, worded, texts, strict=True)]
            bands = [row.view(np.int64) if w else None for row, w in zip(signed, worded, strict=True)]
            short = [row.tobytes() for row in packed(signed)]
            columns = [batch.column(0).slice(first, len(texts)), pa.array(contents, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(short, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "content", "bands", "signature"])


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, then of its whole text: ``content``, equal for copies, the ``bands``, and the packed ``signature``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_sign, "doc_id long, content binary, bands array<long>, signature binary")


def together(signed: DataFrame, most: int = TOGETHER) -> DataFrame:
    """``meeting``, ``doc_id`` and ``signature``: two documents with a band in common share a meeting."""
    rows = signed.select("doc_id", F.posexplode("bands").alias("band", "value")).select("doc_id", F.xxhash64("band", "value").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("*", F.ceil(F.col("n") / most).cast("int").alias("parts")).checkpoint()
    members = look_up(rows, sizes, "bucket", "n", "doc_id").where("parts IS NOT NULL")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    members = members.select("doc_id", "bucket", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    meeting = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    return members.select("doc_id", meeting.alias("meeting")).join(signed.select("doc_id", "signature"), "doc_id").select("meeting", "doc_id", "signature")


def linked(signed: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of signatures and of alike ones: enough links to join all that alike ones lead to."""
    left = np.arange(len(signed))
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            step = max(PAIRS_AT_ONCE // len(left), 1)
            now, reached = reached[:step], reached[step:]
            alike = np.concatenate([estimated(signed[now][:, None], signed[some][None]) for some in np.array_split(left, len(left) // PAIRS_AT_ONCE + 1)], axis=1) >= least
            met = alike.any(axis=0)
            yield now[alike[:, met].argmax(axis=0)], left[met]
            reached, left = np.concatenate([reached, left[met]]), left[~met]


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links between documents of the same meeting; these come in order, and a batch may end within one."""
    held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, COORDINATES // 16), np.uint64)]
    for batch in itertools.chain(batches, [None]):
        rows = held
        if batch is not None and batch.num_rows:
            signed = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            rows = [np.concatenate(x) for x in zip(held, [batch.column(0).to_numpy(), batch.column(1).to_numpy(), signed], strict=True)]
        if not len(rows[0]):
            continue
        starts = np.flatnonzero(np.append(True, rows[0][1:] != rows[0][:-1]))
        sizes = np.diff(np.append(starts, len(rows[0])))
        if batch is not None:
            held = [r[starts[-1] :] for r in rows]
            starts, sizes = starts[:-1], sizes[:-1]
        _, ids, signed = rows
        pairs = starts[sizes == 2]
        pairs = pairs[estimated(signed[pairs], signed[pairs + 1]) >= least]
        found = [(ids[pairs], ids[pairs + 1])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            found.extend((ids[start + a], ids[start + b]) for a, b in linked(signed[start : start + size], least))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.record_batch([pa.array(a), pa.array(b)], ["doc_id", "other"])


def near_links(signed: DataFrame, similarity: float = SIMILARITY, most: int = TOGETHER) -> DataFrame:
    """Links between the documents of ``signed``, one for each signature: enough to join all that alike ones lead to."""
    met = together(signed, most).repartition("meeting").sortWithinPartitions("meeting", "doc_id")
    return met.mapInArrow(lambda batches: _compare(batches, similarity - SLACK), "doc_id long, other long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the least ``doc_id`` of its near duplicates.

    Signatures decide: of two documents exactly at the threshold 19 in 20 are linked, and
    some a little below it.  ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    A null text counts as empty; of texts without any letter or digit only equal ones are
    copies.  Rows that repeat a ``doc_id`` appear once per row and share a class only if
    their texts do; a null ``doc_id`` gets a null class and joins no other.
    """
    signed = signatures(docs).checkpoint()
    same = signed.where("doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).checkpoint()
    one = signed.join(same.select("content", F.col("first").alias("doc_id")), ["content", "doc_id"]).dropDuplicates(["doc_id"])
    found = components(near_links(one.select("doc_id", "bands", "signature").checkpoint(), similarity))
    roots = same.join(found, same["first"] == found["node"], "left").select("content", "n", F.coalesce("component", "first").alias("root")).checkpoint()
    classes = look_up(signed.select("doc_id", "content"), roots, "content", "n", "doc_id")
    return classes.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("root")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep the document with the least ``doc_id`` of every class, with all its columns.

    Rows with a null ``doc_id`` cannot be told apart and stay.  Of rows that
    repeat a ``doc_id``, all stay or none.
    """
    gone = near_duplicate_classes(docs, similarity).where("doc_id != class_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
