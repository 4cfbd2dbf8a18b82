"""Whitening of embeddings: projection on their main components, each scaled to variance 1.

The covariance of the vectors is a small matrix, added up by Spark.  Its leading
eigenvectors come from contour integration (FEAST): solves with complex shifts around an
interval of eigenvalues project random vectors onto that interval's components, and a
Rayleigh-Ritz step extracts them.  The inertia of the shifted matrix tells how many
eigenvalues an interval holds; it sets the intervals and proves that none was missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components that vectors are projected on.
COMPONENTS = 8
#: Eigenvalues below this share of the largest are rounding errors: their components don't exist.
NO_VARIANCE = 1e-10
#: Solves on the half circle around an interval.
QUADRATURE_POINTS = 8


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are less than `shift`.

    By Sylvester's law these are the negative pivots of the shifted matrix.  Each step
    eliminates the largest diagonal entry, or the two rows of the largest other entry if
    the diagonal is small beside it; such a pair has one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    negative = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        other = np.abs(rest - np.diag(np.diag(rest)))
        i = int(diagonal.argmax())
        chosen = [i]
        if diagonal[i] < 0.64 * other.max():
            chosen = list(np.unravel_index(other.argmax(), other.shape))
            negative += 1
        elif rest[i, i] < 0:
            negative += 1
        elif rest[i, i] == 0:
            break  # all that is left is zero: eigenvalues equal to the shift
        left = np.delete(np.arange(len(rest)), chosen)
        pivot, across = rest[np.ix_(chosen, chosen)], rest[np.ix_(left, chosen)]
        rest = rest[np.ix_(left, left)] - across @ np.linalg.solve(pivot, across.T)
        rest = (rest + rest.T) / 2
    return negative


def eigenpairs_between(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix between two values that are none, descending, and their unit eigenvectors as columns."""
    size = len(matrix)
    count = eigenvalues_below(matrix, high) - eigenvalues_below(matrix, low)
    width = min(size, count + max(8, count))
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    angles = math.pi / 2 * (1 - nodes)
    radius = (high - low) / 2
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    scale = max(abs(low), abs(high), float(np.abs(matrix).max()))
    for _ in range(60):
        projected = np.zeros_like(basis)
        for angle, weight in zip(angles, weights, strict=True):
            turn = radius * np.exp(1j * angle)
            solved = np.linalg.solve((low + radius + turn) * np.eye(size) - matrix, basis.astype(complex))
            projected += weight / 2 * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turns
        inside = (values > low) & (values < high)
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        if inside.sum() == count and error <= 1e-14 * size * scale:
            break
    if inside.sum() != count:
        raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues between {low} and {high}")
    return values[inside][::-1], basis[:, inside][:, ::-1]


def nth_largest(matrix: np.ndarray, n: int, high: float) -> float:
    """The n-th largest eigenvalue, found to a millionth of `high` by bisection from 0 to there; 0 if it is no larger."""
    low, step = 0.0, high / 2
    for _ in range(20):
        if len(matrix) - eigenvalues_below(matrix, low + step) >= n:
            low += step
        step /= 2
    return low


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, at most `most` of those above zero, and their unit eigenvectors as columns.

    Intervals span values of like size and are cut in gaps between eigenvalues, so that the
    contour around each tells its own components from all others.
    """
    size = len(covariance)
    high = float(np.abs(covariance).sum(axis=1).max(initial=0)) * (1 + 1e-9)
    most = min(most, size - eigenvalues_below(covariance, NO_VARIANCE * high)) if high else 0
    values, vectors = np.zeros(0), np.zeros((size, 0))
    while len(values) < most:
        last = min(most, size - eigenvalues_below(covariance, high / 8))
        if last > len(values):
            smallest, next_one = nth_largest(covariance, last, high), nth_largest(covariance, last + 1, high)
            while last < size and smallest - next_one < 1e-5 * high:  # equal values stay together
                last, smallest, next_one = last + 1, next_one, nth_largest(covariance, last + 2, high)
            low = (smallest + next_one) / 2
            found = eigenpairs_between(covariance, low, high)
            values, vectors = np.append(values, found[0]), np.hstack([vectors, found[1]])
            high = low
        else:
            high /= 8
    return values[:most], vectors[:, :most]


def as_matrix(column, size: int) -> np.ndarray:
    """An Arrow column of lists with `size` entries each as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)


def covariance_of(vectors: DataFrame, size: int, count: int, mean: np.ndarray, change: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> np.ndarray:
    """Covariance, with divisor `count`, of the one column of `vectors` after `change`; `mean` is the mean after it."""
    width = len(mean)

    def products(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros((width, width))
        for batch in batches:
            centred = change(as_matrix(batch.column(0), size)) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), *map(pa.array, total)], names=["row", *(f"c{i}" for i in range(width))])

    schema = ", ".join(["row int", *(f"c{i} double" for i in range(width))])
    rows = vectors.mapInArrow(products, schema).groupBy("row").agg(*(F.sum(f"c{i}").alias(f"c{i}") for i in range(width))).toPandas()
    found = np.zeros((width, width))
    found[rows["row"]] = rows.drop(columns="row")
    return (found + found.T) / 2 / count


def sums_of(vectors: DataFrame, size: int, width: int, kind: str = "double", change: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> list:
    """The sum of each entry of the one column of `vectors` after `change`."""

    def sums(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(width, dtype=np.int64 if kind == "long" else float)
        for batch in batches:
            total = total + change(as_matrix(batch.column(0), size)).astype(total.dtype).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in total], names=[f"c{i}" for i in range(width)])

    found = vectors.mapInArrow(sums, ", ".join(f"c{i} {kind}" for i in range(width)))
    exact = "decimal(38,0)" if kind == "long" else kind
    row = found.agg(*(F.sum(F.col(f"c{i}").cast(exact)).alias(f"c{i}") for i in range(width))).first()
    return [value or 0 for value in row]


def exact_deviations(x: np.ndarray, sums: list[int], count: int) -> list[Decimal | None]:
    """For each row the exact sum of (count * entry - sum)^2; null from 10^38 on."""
    middle = [round(total / count) for total in sums]
    rest = [total - count * m for total, m in zip(sums, middle, strict=True)]
    near = x.astype(np.int64) - np.array(middle)
    largest = int(np.abs(near).max(initial=0))
    if largest * max(largest, count) * len(sums) >= 1 << 62:
        near = near.astype(object)  # numbers of any size
    squares, products = (near * near).sum(axis=1).tolist(), (near * np.array(rest, dtype=near.dtype)).sum(axis=1).tolist()
    constant = sum(r * r for r in rest)
    found = [count * count * s - 2 * count * p + constant for s, p in zip(squares, products, strict=True)]
    return [Decimal(value) if value < 10**38 else None for value in found]


def whole_numbers(vector: str) -> Column:
    """Entries as whole numbers, in steps of 1/1024 from 100000 on; null for a vector with a null or non-finite entry."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**40))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * 1024) + 100000))


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of the vectors of `rows`: a row per vector and component, numbered from 1.

    Besides the key these have n, the number of vectors; deviation, the exact sum over
    dimensions of the squares of n times an entry less the sum of that entry over all vectors;
    whitened; explained, the component's share of the variance; and identity_error, the
    largest difference between the covariance of the result and the identity matrix.

    Vectors that are null, hold a null, a non-finite entry or one beyond 2 to the power of
    40, or differ in length from most others (of lengths equally common: from the longest)
    are left out.  Repeated rows count as often as they occur.  There are fewer components
    where the vectors span fewer dimensions, and no rows if all vectors are equal or the
    table is empty.  Other columns are ignored.
    """
    usable = rows.select(F.col(key).alias("key"), whole_numbers(vector).alias("x")).where("size(x) > 0")
    lengths = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, count = lengths or (1, 0)
    usable = usable.where(F.size("x") == size)
    vectors = usable.select("x")
    sums = [int(x) for x in sums_of(vectors, size, size, "long")]
    mean = np.array([x / max(count, 1) for x in sums])
    covariance = covariance_of(vectors, size, max(count, 1), mean)
    values, components = leading_components(covariance, most)
    width, error = len(values), 0.0

    def change(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ components / np.sqrt(values)

    if width:
        centre = np.array(sums_of(vectors, size, width, change=change)) / count
        error = float(np.abs(covariance_of(vectors, size, count, centre, change) - np.eye(width)).max())

    def project(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            x = as_matrix(batch.column(1), size)
            row = pa.array(np.repeat(np.arange(len(x)), width))
            component = np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))
            deviation = pa.array(exact_deviations(x, sums, count), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), pa.array(component), deviation.take(row), pa.array(change(x).ravel())], names=["key", "component", "deviation", "whitened"])

    shares = F.element_at(F.array(*map(F.lit, (values / max(np.trace(covariance), 1e-300)).tolist() or [0.0])), F.col("component"))
    schema = f"key {rows.schema[key].dataType.simpleString()}, component int, deviation decimal(38,0), whitened double"
    found = (usable if width else usable.limit(0)).mapInArrow(project, schema)
    return found.select(F.col("key").alias(key), "component", F.lit(count).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))
