"""Whitening of embeddings by exact arithmetic.

Entries become integers, so that the sums over all vectors, and from them the scatter
matrix ``n * sum(x x') - S S'``, are exact: no rounding depends on how rows are spread over
tasks.  Its characteristic polynomial is found modulo many primes, each by reduction to
Hessenberg form, and put together by the Chinese remainder theorem.  All its roots are
real, so Descartes' rule of signs counts those above a number exactly; halving intervals
gives each to any precision.  Inverse iteration in long fixed-point numbers then finds the
null space that belongs to a root: a component.

The matrix has one row per dimension, whatever the number of vectors.  It is all that the
Spark driver gets to see of them.
"""

from __future__ import annotations

import decimal
import math
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import new_work_dir

#: Units per 1.0 in which entries are counted.
SCALE = 256
COMPONENTS = 4

#: Bits to which roots are found, and binary places of the fixed-point numbers.
ROOT_BITS = 100
PLACES = 256
#: Bits of each of the three numbers that make up a long sum.
_LIMB = 60
_FIRST_PRIME = 2**31 - 1


def _is_prime(n: int) -> bool:
    """Miller and Rabin's test; these bases settle every number below 3.2 billion."""
    d, r = n - 1, 0
    while d % 2 == 0:
        d, r = d // 2, r + 1
    for base in (2, 3, 5, 7):
        x = pow(base, d, n)
        if x in (1, n - 1):
            continue
        for _ in range(r - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


def primes_beyond(product: int) -> list[int]:
    """Primes below 2^31, from the largest down, whose product exceeds the given number."""
    found, reached, n = [], 1, _FIRST_PRIME
    while reached <= product:
        if _is_prime(n):
            found.append(n)
            reached *= n
        n -= 2
    return found


def modular_polynomials(matrices: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomials of square matrices, each modulo its prime, highest power first."""
    h, p = matrices.astype(np.int64), primes.astype(np.int64)
    count, d = h.shape[:2]
    every, by = np.arange(count), p[:, None]
    for k in range(d - 2):
        # bring a pivot below the diagonal by swapping rows, and columns to keep the matrix similar
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(axis=1)
        h[every, pivot], h[every, k + 1] = h[every, k + 1].copy(), h[every, pivot].copy()
        h[every, :, pivot], h[every, :, k + 1] = h[every, :, k + 1].copy(), h[every, :, pivot].copy()
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(h[:, k + 1, k], p, strict=True)])
        factor = h[:, k + 2 :, k] * inverse[:, None] % by
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, None, k + 1] % by[:, None]) % by[:, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None] % by[:, None]).sum(axis=2)) % by
    # polynomials of the leading blocks, lowest power first
    made = np.zeros((count, d + 1, d + 1), dtype=np.int64)
    made[:, 0, 0] = 1
    for k in range(d):
        made[:, k + 1, 1:] = made[:, k, :-1]
        made[:, k + 1] = (made[:, k + 1] - h[:, k, k, None] * made[:, k]) % by
        below = np.ones(count, dtype=np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            made[:, k + 1] = (made[:, k + 1] - (below * h[:, i, k] % p)[:, None] * made[:, i]) % by
    return made[:, d, ::-1]


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """Coefficients of ``det(t I - matrix)``, highest power first, of a positive semidefinite integer matrix."""
    trace = sum(row[i] for i, row in enumerate(matrix))
    # a coefficient is a sum of products of roots, which add up to the trace
    primes = primes_beyond(2 * (trace + 1) ** len(matrix))
    entries = np.array(matrix, dtype=object)
    rest = modular_polynomials(np.array([(entries % p).astype(np.int64) for p in primes]), np.array(primes))
    product = math.prod(primes)
    shares = [product // p * pow(product // p, -1, p) for p in primes]
    found = [sum(int(r) * s for r, s in zip(column, shares, strict=True)) % product for column in rest.T]
    return [c - product if 2 * c > product else c for c in found]


def roots_above(coefficients: list[int], number: int, places: int) -> int:
    """How many roots, all of them real, exceed ``number / 2**places``."""
    # with t = (u + number) / 2**places, the roots above are those with u > 0
    shifted = [c << (places * i) for i, c in enumerate(coefficients)]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += shifted[i - 1] * number
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int, bits: int = ROOT_BITS) -> list[tuple[int, int]]:
    """The largest positive roots, falling, each as ``(m, places)`` for ``m / 2**places``.

    ``bits`` of each are right.  A root that occurs several times is given as often.
    """
    zeros = next(i for i, c in enumerate(reversed(coefficients)) if c)
    count = min(count, len(coefficients) - 1 - zeros)
    high, found = 1 - coefficients[1], []
    for wanted in range(1, count + 1):
        low, top, places = 0, high, 0
        while low == 0 or low.bit_length() < bits:
            if top - low <= 1:
                low, top, places = 2 * low, 2 * top, places + 1
            middle = (low + top) // 2
            if roots_above(coefficients, middle, places) >= wanted:
                low = middle
            else:
                top = middle
        found.append((low, places))
    return found


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve linear equations in fixed-point numbers; a pivot of zero counts as the least unit."""
    a, b = matrix.copy(), right.copy()
    d = len(b)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1 :, k] << PLACES) // a[k, k]
        a[k + 1 :, k:] -= factor[:, None] * a[k, k:] >> PLACES
        b[k + 1 :] -= factor * b[k] >> PLACES
    for k in range(d - 1, -1, -1):
        b[k] = (b[k] << PLACES) // a[k, k]
        b[:k] -= a[:k, k] * b[k] >> PLACES
    return b


def _unit(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Scale a fixed-point vector to length 1 after taking out its share of other unit vectors."""
    size = int(np.max(np.abs(vector))).bit_length()
    vector = vector << PLACES >> size
    for other in others:
        vector = vector - (other * (np.sum(other * vector) >> PLACES) >> PLACES)
    return (vector << PLACES) // (math.isqrt(int(np.sum(vector * vector))) or 1)


def unit_eigenvectors(matrix: list[list[int]], roots: list[tuple[int, int]]) -> np.ndarray:
    """One column per root: unit vectors at right angles, also where a root occurs several times."""
    scaled = np.array([[x << PLACES for x in row] for row in matrix], dtype=object)
    found = []
    for i, (root, places) in enumerate(roots):
        same = [found[j] for j in range(i) if roots[j] == roots[i]]
        shifted = scaled.copy()
        shifted[np.diag_indices(len(matrix))] -= (root << PLACES) >> places
        draw = random.Random(i)
        vector = np.array([draw.randint(1, 2**30) << PLACES - 30 for _ in matrix], dtype=object)
        for _ in range(3):
            vector = _unit(_solved(shifted, vector), same)
        found.append(vector)
    return np.array([[float(x) / 2.0**PLACES for x in v] for v in found]).reshape(len(found), len(matrix)).T


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into its whitened components."""

    #: Different vectors that it was fitted on, and their sum in each dimension.
    n: int
    sums: tuple[int, ...]
    #: A column for each component: the unit vector over the root of its eigenvalue in the scatter matrix.
    weights: np.ndarray
    #: Share of the whole variance in each component.
    explained: tuple[float, ...]


def whole_vector(vector: Column, dimensions: Column) -> Column:
    """Entries in whole units, rounded down; null if the vector or an entry is null or not finite.

    Missing dimensions count as zero.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    units = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))
    return F.when(finite, F.concat(units, F.array_repeat(F.lit(0).cast("long"), dimensions - F.size(units))))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _largest(x: np.ndarray) -> int:
    return max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of one task: of ones, entries and products of entries, each as three numbers."""
    total = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _rows(batch.column(0))
        x = np.column_stack([np.ones(len(x), dtype=np.int64), x])
        # doubles hold whole numbers exactly up to 2^53
        exact = _largest(x) ** 2 * len(x) < 2**53
        x = x.astype(np.float64) if exact else x.astype(object)
        products = x.T @ x
        total = total + (products.astype(np.int64) if exact else products).astype(object)
    if isinstance(total, int):
        return
    i, j = np.triu_indices(len(total))
    values, low = total[i, j], (1 << _LIMB) - 1
    limbs = [values & low, values >> _LIMB & low, values >> 2 * _LIMB]
    yield pa.record_batch([pa.array(i), pa.array(j), *[pa.array(x.tolist(), pa.int64()) for x in limbs]], ["i", "j", "low", "middle", "high"])


def scatter_sums(fitted: DataFrame) -> list[list[int]]:
    """Exact sums of products over all ``x``, each with a one put before its entries."""
    sums = fitted.select("x").mapInArrow(_scatter, "i long, j long, low long, middle long, high long").groupBy("i", "j")
    rows = sums.agg(*[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("low", "middle", "high")]).collect()
    size = max((r.j for r in rows), default=-1) + 1
    made = [[0] * size for _ in range(size)]
    for r in rows:
        made[r.i][r.j] = made[r.j][r.i] = int(r.low) + (int(r.middle) << _LIMB) + (int(r.high) << 2 * _LIMB)
    return made


def fit_whitening(fitted: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Find the components of the vectors ``x``, whole numbers of one length; each row counts.

    There are fewer components where the vectors lie in fewer dimensions, and none without vectors.
    """
    sums = scatter_sums(fitted) or [[0]]
    n, first = sums[0][0], sums[0][1:]
    scatter = [[n * sums[i + 1][j + 1] - first[i] * first[j] for j in range(len(first))] for i in range(len(first))]
    trace = sum(row[i] for i, row in enumerate(scatter))
    roots = largest_roots(characteristic_polynomial(scatter), components) if trace else []
    values = [root / 2**places for root, places in roots]
    weights = unit_eigenvectors(scatter, roots) / np.sqrt(values) if roots else np.empty((len(first), 0))
    return Whitening(n, tuple(first), weights, tuple(v / trace for v in values))


def _deviations(column: pa.Array, model: Whitening) -> np.ndarray:
    """``n * x - S`` for each vector, exact."""
    x, sums = _rows(column), np.array(model.sums, dtype=object)
    if model.n * _largest(x) + max(map(abs, model.sums), default=0) < 2**62:
        return model.n * x - sums.astype(np.int64)
    return model.n * x.astype(object) - sums


def identity_error(fitted: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""
    k = model.weights.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if batch.num_rows:
                z = _deviations(batch.column(0), model).astype(np.float64) @ model.weights
                z = np.column_stack([np.ones(len(z)), z])
                total += z.T @ z
        i, j = np.indices(total.shape)
        yield pa.record_batch([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "total"])

    sums = np.zeros((k + 1, k + 1))
    for r in fitted.select("x").mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        sums[r.i, r.j] = r.total
    mean = sums[0, 1:] / model.n
    return float(np.abs(sums[1:, 1:] / model.n - np.outer(mean, mean) - np.eye(k)).max())


def whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """Each row's components: ``vec_id``, ``component`` from 1, ``deviation`` and ``whitened``.

    ``rows`` has ``vec_id`` and whole vectors ``x``.  ``deviation`` is the squared distance from
    the mean in units of ``1 / n``, exact, null beyond 38 digits.
    """
    k = model.weights.shape[1]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            away = _deviations(batch.column(1), model)
            if away.dtype == object or _largest(away) ** 2 * away.shape[1] >= 2**63:
                squares = (away.astype(object) ** 2).sum(axis=1)
                squares = pa.array([decimal.Decimal(v) if v < 10**38 else None for v in squares], pa.decimal128(38, 0))
            else:
                squares = pa.array((away**2).sum(axis=1)).cast(pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(batch.num_rows), k))
            values = away.astype(np.float64) @ model.weights
            numbers = np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)
            yield pa.record_batch([batch.column(0).take(each), pa.array(numbers), squares.take(each), pa.array(values.ravel())], ["vec_id", "component", "deviation", "whitened"])

    return rows.select("vec_id", "x").mapInArrow(turn, "vec_id long, component int, deviation decimal(38,0), whitened double")


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector, fitted on each different vector once.

    ``embeddings`` has ``vec_id`` and ``embedding``, an array of numbers; other columns are
    ignored.  Vectors that are null or hold a null or an entry that is not finite are left out.
    Shorter vectors count as filled up with zeros.  Rows that repeat a ``vec_id`` and rows
    without one appear each.  Without two different vectors there are no components and no rows.

    Columns: those of :func:`whitened`, then ``n``, the number of different vectors;
    ``explained``, the component's share of the variance; and ``identity_error``, how far the
    covariance of the result is from the identity.
    """
    spark = embeddings.sparkSession
    dimensions = F.coalesce(embeddings.agg(F.max(F.size("embedding")).alias("d")).scalar(), F.lit(0))
    rows = embeddings.select(F.col("vec_id").cast("long"), whole_vector(F.col("embedding"), dimensions).alias("x")).where("x IS NOT NULL")
    # as Parquet, as columns of small whole numbers take little room
    path = new_work_dir(spark, "vectors")
    rows.select("x").distinct().write.parquet(path)
    fitted = spark.read.parquet(path)
    model = fit_whitening(fitted, components)
    if not model.explained:
        return whitened(rows, model).select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("n", "long"), ("explained", "double"), ("identity_error", "double"))])
    share = F.element_at(F.array(*map(F.lit, model.explained)), F.col("component"))
    return whitened(rows, model).select("*", F.lit(model.n).cast("long").alias("n"), share.alias("explained"), F.lit(identity_error(fitted, model)).alias("identity_error"))
