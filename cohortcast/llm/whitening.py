"""Whitening of embeddings by components that are exact to double precision.

Vectors are rounded to a grid, so their scatter matrix is an integer matrix and its characteristic
polynomial has integer coefficients. The polynomial is found exactly, from its values modulo many
primes; its roots, the eigenvalues, are all real and are isolated by counting sign changes; each
component is then the null vector of the matrix less its eigenvalue. Neither the number of rows nor
close eigenvalues cost accuracy.

Rows stay in Spark: the driver gets one matrix as wide as a vector. Of each distinct rounded vector
one counts, so copies don't pull the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.rows import append_columns

#: Steps of the grid per unit.
GRID = 64
#: Binary places to which eigenvalues of the integer matrix are found.
PLACES = 24


def _grid(vectors: pa.ListArray) -> pa.BinaryArray:
    """Vectors on the grid; null where one is null, empty, or holds a null or non-finite entry."""
    widths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(widths)])
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    # beyond that, neighbouring doubles are further apart than the grid
    fits = np.abs(values) < 2**53 / GRID
    misfits = np.concatenate([[0], np.cumsum(~fits)])[ends]
    steps = np.floor(np.where(fits, values, 0) * GRID).astype(np.int64)
    valid = pa.array((widths > 0) & (np.diff(misfits) == 0))
    buffers = [valid.buffers()[1], pa.py_buffer(ends * 8), pa.py_buffer(steps)]
    return pa.Array.from_buffers(pa.large_binary(), len(vectors), buffers).cast(pa.binary())


def on_grid(df: DataFrame, column: str = "embedding") -> DataFrame:
    """``df`` with ``grid``: each vector rounded down to the grid, as the bytes of 64-bit integers.

    It is null for vectors that take no part: null or empty ones, and those with null, non-finite or
    extremely large entries.
    """

    grid = T.StructType([T.StructField("grid", T.BinaryType())])
    return append_columns(df, column, grid, lambda: lambda vectors: [_grid(vectors)], as_arrow=True)


def scatter(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and exact scatter matrix (number squared times covariance) of the column ``grid``.

    Each task adds up a matrix; the entries of the tasks' matrices are added as exact decimals.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), dtype=object)
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int64).reshape(-1, width)
            x = np.hstack([np.ones((len(x), 1), dtype=np.int64), x])
            largest = int(np.abs(x).max(initial=0))
            # doubles multiply matrices much faster than integers and are exact up to 2**53
            exact = np.float64 if largest**2 * len(x) < 2**53 else object
            product = x.T.astype(exact) @ x.astype(exact)
            total = total + (product.astype(np.int64).astype(object) if exact is np.float64 else product)
        place = [i for i in range(total.size) if total.flat[i]]
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array([str(total.flat[i]) for i in place])], names=["place", "sum"])

    sums = vectors.select("grid").mapInArrow(partial, "place int, sum string")
    matrix = np.zeros((width + 1) ** 2, dtype=object)
    for place, total in sums.groupBy("place").agg(F.sum(F.col("sum").cast("decimal(38,0)"))).toLocalIterator():
        matrix[place] = int(total)
    matrix = matrix.reshape(width + 1, width + 1)
    n, s = matrix[0, 0], matrix[0, 1:]
    return n, s, n * matrix[1:, 1:] - np.outer(s, s)


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial of a matrix modulo a prime below 2**31, highest power first.

    The matrix is brought to Hessenberg form, from which the polynomial follows by recurrence.
    """
    h = np.array(matrix % p, dtype=np.int64)
    n = len(h)
    for k in range(n - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not below.size:
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1]) % p
        for i in np.flatnonzero(factor):
            h[:, k + 1] = (h[:, k + 1] + factor[i] * h[:, k + 2 + i]) % p
    polynomials = [np.array([1] + [0] * n, dtype=np.int64)]  # lowest power first
    for m in range(n):
        q = (np.roll(polynomials[m], 1) - h[m, m] * polynomials[m]) % p
        under = 1
        for i in range(m - 1, -1, -1):
            under = under * int(h[i + 1, i]) % p
            if not under:
                break
            q = (q - under * int(h[i, m]) % p * polynomials[i]) % p
        polynomials.append(q)
    return polynomials[n][::-1]


def _primes(bits: int) -> list[int]:
    """Primes below 2**31, largest first, whose product has more than ``bits`` bits."""
    found, n = [], 2**31 - 1
    while len(found) * 30 <= bits:
        # these bases decide primality for all numbers below 3.2e9
        if all(pow(b, n - 1, n) == 1 and _strong(n, b) for b in (2, 3, 5, 7)):
            found.append(n)
        n -= 2
    return found


def _strong(n: int, base: int) -> bool:
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    x = pow(base, odd, n)
    return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Coefficients of an integer scatter matrix's polynomial, highest power first.

    Spark works out the remainders for many primes; together they determine the coefficients, which
    the diagonal bounds, as the matrix has no negative eigenvalue.
    """
    primes = _primes(sum((int(x) + 1).bit_length() for x in matrix.diagonal()) + 2)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [polynomial_modulo(matrix, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], names=["prime", "rest"])

    jobs = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 16))
    product = math.prod(primes)
    coefficients = [0] * (len(matrix) + 1)
    for prime, rest in jobs.mapInArrow(remainders, "prime long, rest array<long>").collect():
        others = product // prime
        unit = others * pow(others, -1, prime)
        coefficients = [(c + r * unit) % product for c, r in zip(coefficients, rest)]
    return [c - product if 2 * c > product else c for c in coefficients]


def _roots_above(coefficients: list[int], point: int) -> int:
    """How many roots are greater than ``point``, repeats counted: the sign changes of the polynomial
    moved there, as all its roots are real."""
    moved = list(coefficients)
    for end in range(len(moved) - 1, 0, -1):
        for i in range(end):
            moved[i + 1] += moved[i] * point
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], k: int, places: int = PLACES) -> list[int]:
    """The ``k`` largest positive roots of a polynomial with real roots only, times 2**places.

    Intervals are halved until each holds one root, which the polynomial's sign then narrows down;
    roots that stay together in an interval of length one count as equal.
    """
    scaled = [c << places * i for i, c in enumerate(coefficients)]
    top = 1 << max(1, (-scaled[1]).bit_length())  # the sum of the roots

    def sign(x: int) -> int:
        value = 0
        for c in scaled:
            value = value * x + c
        return (value > 0) - (value < 0)

    found: list[int] = []
    open_intervals = [(0, top, _roots_above(scaled, 0), 0)]  # roots above each end
    while open_intervals and len(found) < k:
        low, high, above_low, above_high = open_intervals.pop()
        n = above_low - above_high
        if n == 0:
            continue
        if high - low == 1:
            found += [high] * n
        elif n == 1:
            right = sign(high)
            if right == 0:
                found.append(high)
                continue
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if sign(middle) in (0, right) else (middle, high)
            found.append(high)
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            open_intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:k]


def null_vectors(matrix: np.ndarray, roots: list[int], places: int = PLACES) -> np.ndarray:
    """A unit vector for each root, as rows: what the matrix less the root takes to zero.

    Inverse iteration finds it in double precision. The remainder it leaves is then worked out in
    whole numbers and corrected for, which gains the digits that subtracting the root has cost.
    """
    n = len(matrix)
    size = float(max(abs(int(x)) for x in matrix.flat)) or 1.0
    vectors: list[np.ndarray] = []
    unit = 1 << 80
    for i, root in enumerate(roots):
        exact = (matrix << places) - np.diag([root] * n).astype(object)
        shifted = np.array([[float(Fraction(int(x), 1 << places)) for x in row] for row in exact]) / size
        same = [vectors[j] for j in range(i) if roots[j] == root]
        v = np.random.default_rng(i).standard_normal(n)
        for _ in range(4):
            v -= sum((s @ v * s for s in same), np.zeros(n))
            border = np.block([[shifted, v[:, None]], [v[None, :], np.zeros((1, 1))]])
            v = np.linalg.lstsq(border, np.append(np.zeros(n), 1.0), rcond=None)[0][:n]
            v /= np.linalg.norm(v)
        if roots.count(root) == 1:
            border = np.block([[shifted, v[:, None]], [v[None, :], np.zeros((1, 1))]])
            whole = np.array([int(x * 2.0**60) << 20 for x in v], dtype=object)
            for _ in range(3):
                left = exact @ whole
                rest = np.array([float(Fraction(int(x), unit << places)) for x in left]) / size
                change = np.linalg.solve(border, np.append(-rest, 0.0))[:n]
                whole = whole + np.array([int(Fraction(float(c)) * unit) for c in change], dtype=object)
            v = np.array([float(Fraction(int(x), unit)) for x in whole])
            v /= np.linalg.norm(v)
        vectors.append(v)
    return np.array(vectors).reshape(-1, n)


@dataclass(frozen=True)
class Whitening:
    """``components`` are unit vectors by falling ``variances``, in steps of the grid; ``explained`` is
    their share of the total variance, ``identity_error`` how far whitened vectors are from having
    the identity as covariance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(gridded: DataFrame, k: int = 16) -> Whitening | None:
    """Up to ``k`` components of the distinct vectors in ``grid``; None if there is no vector.

    Vectors of another length than most take no part. Directions without variance give no component.
    """
    lengths = gridded.where("grid IS NOT NULL").groupBy((F.length("grid") / 8).cast("int").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    width = common["width"]
    n, sums, matrix = scatter(gridded.where(F.length("grid") == 8 * width).select("grid").distinct(), width)
    roots = largest_roots(characteristic_polynomial(gridded.sparkSession, matrix), k) if matrix.any() else []
    vectors = null_vectors(matrix, roots)
    scale = float(n) ** 2
    variances = np.array([float(Fraction(r, 1 << PLACES)) for r in roots]) / scale
    covariance = np.array([[float(Fraction(int(x), int(n) ** 2)) for x in row] for row in matrix])
    whitener = vectors / np.sqrt(variances)[:, None]
    error = np.abs(whitener @ covariance @ whitener.T - np.eye(len(roots))).max(initial=0.0)
    total = float(Fraction(int(matrix.trace()), int(n) ** 2)) or 1.0
    return Whitening(int(n), sums, vectors, variances, variances / total, float(error))


def whiten(gridded: DataFrame, model: Whitening) -> DataFrame:
    """The rows that take part, with ``whitened`` (one value per component) and ``deviation``: the squared
    distance from the mean, times the squared number of fitted vectors, an exact whole number."""
    width = len(model.sums)
    sums, n = model.sums, model.n
    matrix = (model.components / np.sqrt(model.variances)[:, None]).T
    mean = np.array([float(Fraction(int(s), n)) for s in sums])
    fields = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.DecimalType(38, 0))]

    def start():
        def step(grids: pa.BinaryArray) -> list:
            x = np.frombuffer(b"".join(grids.to_pylist()), dtype=np.int64).reshape(-1, width)
            reach = n * int(np.abs(x).max(initial=0)) + max(abs(int(s)) for s in sums)
            kind = np.int64 if reach**2 * width < 2**63 else object
            away = n * x.astype(kind) - sums.astype(kind)
            values, deviation = (x - mean) @ matrix, (away * away).sum(axis=1)
            starts = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
            deviation = pa.array(deviation if kind is np.int64 else deviation.tolist(), None if kind is np.int64 else pa.decimal128(38, 0))
            return [pa.ListArray.from_arrays(starts, values.ravel()), deviation.cast(pa.decimal128(38, 0))]

        return step

    return append_columns(gridded.where(F.length("grid") == 8 * width), "grid", T.StructType(fields), start, as_arrow=True)
