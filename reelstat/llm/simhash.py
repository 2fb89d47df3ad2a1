"""Near duplicates by SimHash: groups of documents whose fingerprints differ in few bits.

A fingerprint of 64 bits is cut into only two segments.  Two fingerprints with at most
three different bits differ in at most one bit of one segment, so they share a variant of
it in which one bit is deleted.  Every fingerprint is indexed under its 64 variants;
fingerprints that meet under one are compared in full.

Equal fingerprints are one from the start.  Under a variant with many fingerprints they
are not all paired: a search goes from fingerprint to fingerprint and looks only at those
that it has not reached.  Where too many for one task share a variant, the rest of the
fingerprint is cut and indexed in the same way, which soon leaves few bits open.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import components
from reelstat.llm.hot_keys import look_up

WORDS = 3
SEED = 42
BITS = 64
MOST_DIFFERENT = 3
#: Fingerprints under one variant that one task compares; three cuts leave at most 2048 different ones.
TOGETHER = 20_000
#: Shingle hashes, and pairs of fingerprints, held as arrays at once.
HASHES_AT_ONCE = 50_000
PAIRS_AT_ONCE = 2_000_000


def shingle_hashes(text: str) -> Iterator[np.ndarray]:
    """XXH64 of every three words in a row, joined by spaces; of all words where there are fewer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # ASCII only, as these are bytes
    if not words:
        return
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    joined = b" ".join(words)
    del words
    n = max(len(ends) - WORDS + 1, 1)
    last = min(WORDS, len(ends)) - 1
    digest = xxhash.xxh64_intdigest
    for first in range(0, n, HASHES_AT_ONCE):
        end = min(first + HASHES_AT_ONCE, n)
        yield np.array([digest(joined[a:b], SEED) for a, b in zip(starts[first:end].tolist(), ends[first + last : end + last].tolist(), strict=True)], dtype=np.uint64)


def simhash(text: str) -> int:
    """The fingerprint: a bit is set if more than half of the shingle hashes have it; 0 without words."""
    ones, n = np.zeros(BITS, dtype=np.int64), 0
    for hashes in shingle_hashes(text):
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [simhash(value.as_py() or "") for value in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(made, pa.int64())], ["doc_id", "fingerprint"])


def simhashes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of its whole text, as a signed number."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_sign, "doc_id long, fingerprint long")


def with_variants(rows: DataFrame, width: int) -> DataFrame:
    """Index fingerprints under variants of the ``width`` bits from ``base`` on, of which half stay open.

    Each half is fixed but for one bit, in every way; the new ``base`` is that of the other half.
    """
    half = width // 2
    ways = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("way"))
    second = F.col("way") >= half
    start = F.col("base") + F.when(second, half).otherwise(0)
    ways = ways.select("*", start.alias("start"), (F.col("base") + F.when(second, 0).otherwise(half)).alias("open"))
    fixed = F.expr(f"shiftrightunsigned(fingerprint, start) & {2**half - 1}L & ~shiftleft(1L, way % {half})")
    return ways.select(F.xxhash64("variant", "way", fixed).alias("variant"), F.col("open").alias("base"), "fingerprint")


def linked(fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of near fingerprints, given as unsigned numbers: enough to join all that near ones lead to."""
    left = fingerprints
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            step = max(PAIRS_AT_ONCE // len(left), 1)
            now, reached = reached[:step], reached[step:]
            near = np.bitwise_count(now[:, None] ^ left[None, :]) <= MOST_DIFFERENT
            met = near.any(axis=0)
            yield now[near[:, met].argmax(axis=0)], left[met]
            reached, left = np.concatenate([reached, left[met]]), left[~met]


def _compare(batches: Iterator[pa.RecordBatch], together: int) -> Iterator[pa.RecordBatch]:
    """Near pairs of each variant, given in order; where it has too many fingerprints, these as they came."""
    names = ["variant", "base", "fingerprint", "other"]
    held = [np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64)]
    crowded = np.empty(0, np.int64)
    for batch in itertools.chain(batches, [None]):
        rows = held if batch is None else [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
        if not len(rows[0]):
            continue
        starts = np.flatnonzero(np.append(True, rows[0][1:] != rows[0][:-1]))
        sizes = np.diff(np.append(starts, len(rows[0])))
        large = (sizes > together) | np.isin(rows[0][starts], crowded)
        keep = len(rows[0])
        if batch is not None and not large[-1]:
            keep = starts[-1]  # the last variant may go on in the next batch
            starts, sizes, large = starts[:-1], sizes[:-1], large[:-1]
        held = [r[keep:] for r in rows]
        if large.any():
            crowded = rows[0][starts[large][-1:]]
            again = np.repeat(large, sizes)
            yield pa.record_batch([*[pa.array(r[:keep][again]) for r in rows], pa.nulls(int(again.sum()), pa.int64())], names)
        values = rows[2].view(np.uint64)  # bits of signed numbers aren't counted as such
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= MOST_DIFFERENT]
        found = [(values[near], values[near + 1])]
        several = (sizes > 2) & ~large
        for start, size in zip(starts[several], sizes[several], strict=True):
            found.extend(linked(values[start : start + size]))
        a, b = (pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found, strict=True))
        yield pa.record_batch([pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int32()), a, b], names)


def near_fingerprints(distinct: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Links between the given different values of ``fingerprint``, enough to join all that near ones lead to.

    ``together`` bounds the fingerprints under one variant that one task compares, until the last cut,
    after which only 11 bits are open.
    """
    rows = distinct.select(F.lit(0).cast("long").alias("variant"), F.lit(0).alias("base"), "fingerprint")
    found = []
    for width, most in ((BITS, together), (BITS // 2, together), (BITS // 4, 2**11)):
        indexed = with_variants(rows, width).repartition("variant").sortWithinPartitions("variant")
        compared = indexed.mapInArrow(lambda batches, most=most: _compare(batches, most), "variant long, base int, fingerprint long, other long").checkpoint()
        found.append(compared.where("other IS NOT NULL").select("fingerprint", "other"))
        rows = compared.where("other IS NULL")
        if rows.isEmpty():
            break
    return functools.reduce(DataFrame.unionByName, found)


def simhash_classes(docs: DataFrame) -> DataFrame:
    """Per document: ``fingerprint``, and in ``component_id`` the least ``doc_id`` that links lead to.

    Two documents are linked if their fingerprints differ in at most three bits.  ``docs``
    has ``doc_id`` and ``text``; other columns are ignored.  A null text counts as empty, and
    texts without words have the fingerprint 0 like any other that comes to 0.  Rows that
    repeat a ``doc_id`` are judged each by its own text.  A row without ``doc_id`` gets no
    component, but may link others.  The fingerprint is given as 16 hexadecimal digits.
    """
    signed = simhashes(docs).checkpoint()
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).checkpoint()
    roots = components(near_fingerprints(distinct))
    members = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", "n", F.coalesce("component", "fingerprint").alias("root")).checkpoint()
    least = members.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("members")).checkpoint()
    named = look_up(members, least, "root", "members", "fingerprint").select("fingerprint", "n", "component_id").checkpoint()
    found = look_up(signed, named, "fingerprint", "n", "doc_id")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
