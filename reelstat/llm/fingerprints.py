"""Document fingerprints that can be compared, and merged, whatever the documents' sizes.

A fingerprint keeps every shingle hash below a fixed share of the hash range.
Texts too short to leave enough hashes there keep their least hashes instead, up
to a bound that the fingerprint names; a short text's fingerprint thus holds all
its shingles.  Two fingerprints are compared below the lower of their bounds,
where both are complete.

As a string: bound and hashes in ascending order, eight hexadecimal digits each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.words import WordHashes, hashed_words, in_slices, remembered, shingles

#: One hash in so many lies below the fixed bound.
SCALE = 16
#: Fewer hashes than this are made up from those above the bound.
LEAST_HASHES = 128
#: Characters whose shingles are held as arrays at once.
CHARS_AT_ONCE = 1_000_000

_ALL = 2**32 - 1
_BOUND = 2**32 // SCALE - 1


def fingerprints_of(texts: list[str], hashes: WordHashes) -> list[str]:
    found, owner = shingles(*hashed_words(texts, hashes))
    rows = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (found >> np.uint64(32)))
    edges = np.searchsorted(rows, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    short = (rows & np.uint64(_ALL)).astype(np.uint32)
    made = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        n = int(np.searchsorted(short[a:b], _BOUND, side="right"))
        bound = _BOUND
        if n < LEAST_HASHES:
            n = min(LEAST_HASHES, b - a)
            bound = _ALL if n == b - a else int(short[a + n - 1])
        made.append(np.concatenate([[bound], short[a : a + n]]).astype(">u4").tobytes().hex())
    return made


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a whole text; a null text counts as empty."""
    hashes = remembered()
    return pa.array([x for _, run in in_slices((t.as_py() for t in text), CHARS_AT_ONCE) for x in fingerprints_of(run, hashes)], pa.string())


def _common(a: str, b: str) -> tuple[int, int, int]:
    """Hashes below the lower bound: in both, in ``a``, in ``b``."""
    x, y = (np.frombuffer(bytes.fromhex(s), ">u4") for s in (a, b))
    bound = min(x[0], y[0])
    x, y = (v[1 : np.searchsorted(v[1:], bound, side="right") + 1] for v in (x, y))
    return len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated Jaccard similarity, 0 to 1; 1 for two texts without words, null where a fingerprint is null."""

    def one(x: str | None, y: str | None) -> float | None:
        if x is None or y is None:
            return None
        if x == y:
            return 1.0
        both, n, m = _common(x, y)
        return both / max(n + m - both, 1)

    return pd.Series([one(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def containment(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share of the first text's shingles that the second holds; 1 if the first has none."""

    def one(x: str | None, y: str | None) -> float | None:
        if x is None or y is None:
            return None
        both, n, _ = _common(x, y)
        return both / n if n else 1.0

    return pd.Series([one(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


@F.pandas_udf(T.StringType())
def merged(a: pd.Series, b: pd.Series) -> pd.Series:
    """The fingerprint of two texts taken together."""

    def one(x: str | None, y: str | None) -> str | None:
        if x is None or y is None:
            return x or y
        u, v = (np.frombuffer(bytes.fromhex(s), ">u4") for s in (x, y))
        bound = min(u[0], v[0])
        both = np.union1d(u[1:], v[1:])
        return np.concatenate([[bound], both[both <= bound]]).astype(">u4").tobytes().hex()

    return pd.Series([one(x, y) for x, y in zip(a, b, strict=True)], dtype=object)
