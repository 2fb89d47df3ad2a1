"""Drop lines that many documents repeat, keeping each in one document.

The distinct lines of at least twenty characters found in three or more documents
go into shards of a minimal perfect hash with the document that keeps the line.
Hashes of the documents' lines are sent past the shard they belong to and probe
its arrays; no line meets another one.  Only the documents that lose a line then
have their lines taken out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.hash_index import HashIndex
from reelstat.llm.words import in_slices

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
#: Lines in one shard of the index, about.
SHARD_LINES = 50_000
#: A shard is copied so many times, so that a line that a third of the documents hold doesn't meet one task.
COPIES = 8

#: Stands for a missing doc_id, which is smaller than any other.
_NO_ID = -(2**63)


def line_key(line: bytes) -> bytes:
    """A line of UTF-8 text without the white space around it, with A to Z in lower case."""
    return line.strip(b" \t\n\v\f\r").lower()


def _long_enough(key: bytes) -> bool:
    return len(key) >= LEAST_CHARS and (len(key) >= 4 * LEAST_CHARS or len(key.decode()) >= LEAST_CHARS)


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in in_slices(t.as_py() for t in batch.column(1)):
            owners, found = [], []
            for i, text in enumerate(texts, first):
                keys = {key for key in map(line_key, text.encode().split(b"\n")) if _long_enough(key)}
                owners += [i] * len(keys)
                found += map(xxhash.xxh3_128_digest, keys)
            halves = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
            ids = batch.column(0).take(pa.array(owners, pa.int64()))
            yield pa.record_batch([ids, pa.array(halves[:, 0]), pa.array(halves[:, 1].astype(np.int32))], ["doc_id", "line", "fingerprint"])


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["line"].to_numpy().view(np.uint64)
    index = HashIndex.build(keys, rows["fingerprint"].to_numpy().view(np.uint32), rows["keeper"].to_numpy())
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "arrays": [index.to_bytes()]})


def line_index(lines: DataFrame) -> tuple[DataFrame, int]:
    """Shards (``shard``, ``arrays``) of the index over lines that enough documents hold, and how many shards there are."""
    repeated = (
        lines.groupBy("line", "fingerprint")
        .agg(F.count("*").alias("n"), F.max(F.coalesce("doc_id", F.lit(_NO_ID))).alias("keeper"))
        .where(F.col("n") >= LEAST_DOCUMENTS)
        # two lines that share 64 bits of their hash but not the fingerprint: the more common one
        .groupBy("line")
        .agg(F.max_by(F.struct("fingerprint", "keeper"), F.struct("n", "fingerprint")).alias("x"))
        .select("line", "x.*")
        .checkpoint()
    )
    shards = repeated.count() // SHARD_LINES + 1
    sharded = repeated.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int"))
    return sharded.groupBy("shard").applyInPandas(_build, "shard int, arrays binary"), shards


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard, its arrays first."""
    shard, index = None, None
    for batch in batches:
        shards, arrays = batch.column("shard").to_numpy(), batch.column("arrays")
        heads = np.flatnonzero(np.asarray(arrays.is_valid()))
        edges = np.unique(np.concatenate([[0], heads, np.flatnonzero(np.diff(shards)) + 1, [batch.num_rows]])).astype(int)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if arrays[a].is_valid:
                shard, index, a = shards[a], HashIndex.from_bytes(arrays[a].as_py()), a + 1
            if a == b or shards[a] != shard:
                continue
            own = batch.slice(a, b - a)
            lines, prints, ids = (own.column(n).to_numpy(zero_copy_only=False) for n in ("line", "fingerprint", "doc_id"))
            known, keeper = index.probe(lines.view(np.uint64), prints.astype(np.int32).view(np.uint32))
            known[known] = keeper != ids[known]
            yield own.select(["doc_id", "line", "fingerprint"]).filter(pa.array(known))


def lines_to_drop(lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose line is repeated and kept by another document."""
    shards, n_shards = line_index(lines)
    none = F.lit(None)
    heads = shards.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"), "arrays", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("line"), F.lit(0).alias("fingerprint")
    )
    ids = F.coalesce("doc_id", F.lit(_NO_ID))
    rows = lines.select(
        F.pmod(F.xxhash64("line"), F.lit(n_shards)).cast("int").alias("shard"), F.pmod(F.hash("doc_id"), F.lit(COPIES)).alias("copy"), none.cast("binary").alias("arrays"), ids.alias("doc_id"), "line", "fingerprint"
    )
    met = heads.unionByName(rows).repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("arrays").isNull())
    return met.select("shard", "arrays", "doc_id", "line", "fingerprint").mapInArrow(_probe, "doc_id long, line long, fingerprint int")


def _take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_lines, n_dropped = [], [], []
        for text, gone in zip(batch.column("text"), batch.column("_gone"), strict=True):
            lines = (text.as_py() or "").encode().split(b"\n")
            n_lines.append(len(lines))
            if gone.is_valid:
                drop = set(gone.as_py())
                lines = [x for x in lines if not (_long_enough(key := line_key(x)) and int.from_bytes(xxhash.xxh3_128_digest(key)[:8], "little", signed=True) in drop)]
            kept.append(b"\n".join(lines).decode())
            n_dropped.append(n_lines[-1] - len(lines))
        added = [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        yield pa.record_batch([batch.column("row"), *added], ["row", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Give every row of ``docs`` its ``text`` without repeated lines, ``n_lines`` before and ``n_dropped``.

    ``docs`` has ``doc_id`` and ``text``; other columns are kept, but for those
    named like the two that are added, which are replaced.  Lines are compared
    without the white space around them and with A to Z in lower case.  Those of at least 20
    characters that three rows or more hold stay only where ``doc_id`` is largest,
    as often as the line stands there.  A null text is one empty line and becomes
    empty.  Rows that repeat a ``doc_id`` count as documents of their own but keep
    or lose a line together; a null ``doc_id`` is smaller than any other.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    lines = docs.select("doc_id", "text").mapInArrow(_line_hashes, "doc_id long, line long, fingerprint int").checkpoint()
    gone = lines_to_drop(lines).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_gone"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    met = rows.join(gone, F.coalesce("row.doc_id", F.lit(_NO_ID)) == gone["_id"], "left").drop("_id")
    added = [T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    kept = met.mapInArrow(_take_out, T.StructType([rows.schema["row"], *added]))
    own = [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return kept.select(*own, "n_lines", "n_dropped")
