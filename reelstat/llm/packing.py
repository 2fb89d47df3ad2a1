"""Pack tokenised documents into training sequences of a fixed length.

Documents are never cut to fill a gap; only those longer than a sequence are cut
into pieces.  The counts of all lengths decide which few lengths go together and
how often (see :mod:`reelstat.llm.packing_plan`); every piece then finds its
sequence from its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.packing_plan import Contents, plan
from reelstat.llm.runs import running_total
from reelstat.llm.words import in_slices, remembered

SEQUENCE_TOKENS = 2048
#: Pieces of one length are numbered in so many parts.
PARTS = 256
#: Runs of text between spaces whose token ids a Python worker remembers.
REMEMBERED_RUNS = 500_000
RUNS_AT_ONCE = 1_000
#: Characters whose new runs are tokenised together.
CHARS_AT_ONCE = 500_000


class TokenIds(dict):
    """Token ids, as bytes of unsigned 32-bit numbers, by run of text between spaces.

    Valid for tokenizers that drop white space and never join text across it.
    """

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__({"": b""})
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_file(tokenizer_file).encode

    def learn(self, runs: Iterable[str]) -> None:
        """Tokenise the runs not yet known, many at a time; token positions tell them apart."""
        if len(self) >= REMEMBERED_RUNS:
            self.clear()
            self[""] = b""
        new = list(set(runs).difference(self))
        for i in range(0, len(new), RUNS_AT_ONCE):
            part = new[i : i + RUNS_AT_ONCE]
            found = self.encode(" ".join(part), add_special_tokens=False)
            lengths = np.fromiter(map(len, part), np.int64, len(part)) + 1
            first = np.cumsum(lengths) - lengths
            owner = np.searchsorted(first, np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids)), side="right") - 1
            ids = np.array(found.ids, dtype="<u4").tobytes()
            edges = (4 * np.searchsorted(owner, np.arange(len(part) + 1))).tolist()
            self.update(zip(part, (ids[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)), strict=True))


def _cut(tokenizer_file: str, end_id: int, capacity: int, with_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered(TokenIds, tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for first, texts in in_slices((t.as_py() for t in batch.column(1)), CHARS_AT_ONCE):
                rows = []
                split = [text.replace("\n", " ").split(" ") for text in texts]
                known.learn(chain.from_iterable(split))
                for i, runs in enumerate(split, first):
                    ids = b"".join(map(known.__getitem__, runs)) + end
                    for start in range(0, len(ids) // 4, capacity):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        rows.append((i, start // capacity, start, len(piece) // 4, zlib.crc32(piece), piece if with_ids else b""))
                at, *columns = zip(*rows, strict=True)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                arrays = [batch.column(0).take(pa.array(at)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
                yield pa.record_batch(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return pieces


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut those longer than a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), and ``ids`` in that form if asked for.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _cut(tokenizer_file, end_id, capacity, with_ids), "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    )
    return rows if with_ids else rows.drop("ids")


def _ranges(chosen: list[tuple[Contents, int]]) -> dict[int, np.ndarray]:
    """By length: first number, first sequence, offset and how many of that length each sequence takes."""
    numbered: dict[int, int] = {}
    found: dict[int, list[tuple[int, int, int, int]]] = {}
    sequence = 0
    for contents, times in chosen:
        offset = 0
        for length, each in contents:
            found.setdefault(length, []).append((numbered.get(length, 0), sequence, offset, each))
            numbered[length] = numbered.get(length, 0) + each * times
            offset += each * length
        sequence += times
    return {length: np.array(rows, dtype=np.int64).T for length, rows in found.items()}


def _placed(ranges: dict[int, np.ndarray]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "_number"))
            sequence, offset = np.empty_like(lengths), np.empty_like(lengths)
            order = np.argsort(lengths, kind="stable")
            edges = np.flatnonzero(np.diff(lengths[order])) + 1
            for own in np.split(order, edges) if len(order) else ():
                length = int(lengths[own[0]])
                first, first_sequence, base, each = ranges[length]
                at = np.searchsorted(first, numbers[own], side="right") - 1
                after = numbers[own] - first[at]
                sequence[own] = first_sequence[at] + after // each[at]
                offset[own] = base[at] + after % each[at] * length
            names = [n for n in batch.schema.names if n != "_number"]
            yield pa.record_batch([*(batch.column(n) for n in names), pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    return place


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences have no gaps before their end.

    ``pieces`` are those of :func:`token_pieces`.  Only the number of pieces of
    each length, at most ``capacity`` numbers, reaches the driver.
    """
    pieces = pieces.checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranges = _ranges(plan(histogram, capacity))
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))
    numbered = running_total(pieces, ["length"], part, ["doc_id", "piece"], F.lit(1), "_number")
    fields = ", ".join(f"`{n}` {k}" for n, k in pieces.dtypes)
    return numbered.mapInArrow(_placed(ranges), f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``docs`` (``doc_id``, ``text``; other columns are ignored).

    A null or empty text is the end id alone.  Rows that repeat a ``doc_id``, or
    have none, are packed one by one like any other.  An empty table gives none.
    """
    return pack(token_pieces(docs, tokenizer_file, end_id, capacity, with_ids), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed with their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, x: F.concat(ids, x["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
