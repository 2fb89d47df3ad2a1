"""What each of five document filters removes, in every order in which they can run.

A document fails a set of filters, kept as a bit mask.  How many documents have each
mask decides every order's counts, so the texts are read once and no order is run.

The filters, each named for the documents that it removes:

* ``A``: fewer than 200 words;
* ``B``: fewer than half of the words distinct;
* ``C``: more than 3% capital letters A to Z;
* ``D``: any of ``# $ % & * |``;
* ``E``: the same text as a document with a smaller id.

For ``E``, a counting Bloom filter goes first.  Every task counts the cells that its own
texts fall into, and the merged counts clear each text that has a cell to itself.  Only
the others, by a digest of the whole text, are grouped to find the least id of each text.
The filter's cells are rows of a table and grow with the documents.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.hot_keys import look_up

FILTERS = "ABCDE"
LEAST_WORDS = 200
#: Cells of the Bloom filter per document and hash function, and the number of functions.
ROOM = 8
FUNCTIONS = 2

_SYMBOL = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_BIT = {name: 1 << i for i, name in enumerate(FILTERS)}


def failures(text: str) -> int:
    """Mask of the filters ``A`` to ``D`` that a text fails."""
    written = text.encode("utf-8", "surrogatepass")
    words = written.split()  # at ASCII white space only, as these are bytes
    capitals = len(written) - len(written.translate(None, _CAPITALS))
    return (
        _BIT["A"] * (len(words) < LEAST_WORDS)
        | _BIT["B"] * (100 * len(set(words)) < 50 * len(words))
        | _BIT["C"] * (100 * capitals > 3 * len(text))
        | _BIT["D"] * (_SYMBOL.search(written) is not None)
    )


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks, digests = [], []
        for value in batch.column(2):
            text = value.as_py() or ""
            masks.append(failures(text))
            digests.append(hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest())
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(masks, pa.int32()), pa.array(digests, pa.binary())], ["doc_id", "part", "mask", "digest"])


def possible_repeats(judged: DataFrame) -> DataFrame:
    """The rows whose ``digest`` may occur twice: every one that does, and a few others."""
    cells = F.lit(ROOM) * F.greatest(judged.agg(F.count("*").alias("n")).scalar(), F.lit(1))
    for function in range(FUNCTIONS):
        cell = F.pmod(F.xxhash64("digest", F.lit(function)), cells)
        counts = judged.groupBy(cell.alias("cell")).agg(F.count("*").alias("n"), F.lit(True).alias("shared")).where("n > 1").checkpoint()
        judged = look_up(judged.withColumn("cell", cell), counts, "cell", "n", "doc_id").where("shared").drop("cell", "shared").checkpoint()
    return judged


def later_copies(judged: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` of the rows whose text a smaller ``doc_id`` has too."""
    rows = possible_repeats(judged).select("doc_id", "digest").where("doc_id IS NOT NULL")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return rows.distinct().join(first, ["doc_id", "digest"], "left_anti")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and the ``mask`` of all filters that they fail: ``n``, ``good``, ``toxic``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.col("text").cast("string"))
    judged = texts.mapInArrow(_judge, "doc_id long, part string, mask int, digest binary").checkpoint()
    copies = later_copies(judged).withColumn("copy", F.lit(_BIT["E"]))
    judged = judged.join(copies, ["doc_id", "digest"], "left")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    mask = F.col("mask") + F.coalesce("copy", F.lit(0))
    return judged.join(known, "doc_id", "left").groupBy("part", mask.alias("mask")).agg(F.count("*").alias("n"), F.count_if("is_good").alias("good"), F.count_if("is_toxic").alias("toxic"))


def _steps() -> Column:
    """Every order's steps: the filter's bit and the bits of those before it, one row each."""
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "bit": _BIT[name], "before": sum(_BIT[x] for x in order[:i])}
        for order in itertools.permutations(FILTERS)
        for i, name in enumerate(order)
    ]
    return F.inline(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, bit int, before int>>"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each language, order of the filters and step: what the step's filter does there.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.  Other columns are ignored.  A null text counts as empty, a null language as
    the empty string.  A row without ``doc_id`` fails no ``E`` and makes no other fail it;
    rows that repeat a ``doc_id`` count each.  Of several labels of a document any counts.
    Without documents there are no rows.

    Columns: ``part``, ``filter_order``, ``step``, then numbers of documents: ``kept`` after the
    step; ``removed`` by it; ``redundant``, which fail the filter but were gone;
    ``unique_fails``, which fail no other; ``good_lost`` and ``toxic_lost`` of those removed;
    ``shapley``, removed by the filter over all orders together.
    """
    counts = mask_counts(docs, labels).select("*", _steps())
    fails, gone = F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    removes = fails & ~gone
    orders = F.lit(len(list(itertools.permutations(FILTERS))))
    # of the filters that a document fails, each is the first in as many orders as any other
    share = (F.col("n") * orders / F.bit_count("mask")).cast("long")
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("long")
    return counts.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone, F.col("n")).alias("kept"),
        total(removes, F.col("n")).alias("removed"),
        total(fails & gone, F.col("n")).alias("redundant"),
        total(F.col("mask") == F.col("bit"), F.col("n")).alias("unique_fails"),
        total(removes, F.col("good")).alias("good_lost"),
        total(removes, F.col("toxic")).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )
