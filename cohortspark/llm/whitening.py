"""Whitening of embeddings: decorrelated components of unit variance, from exact integer sums.

Every entry becomes a whole number of steps, so the scatter of all vectors is a matrix of integers,
added up without rounding whatever the number of vectors and the order of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm import spectrum

#: Steps to a unit; a power of two, so that scaling loses nothing.
STEPS = 64
#: Products below this are exact in floating point.
EXACT = 2**53
ROWS = 2000
OUTPUT = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is complete and finite, and as long as most of them are (of equally common lengths the longest).

    Entries that overflow a long once counted in steps are taken for infinite.
    """
    largest = float(2**62 // STEPS)
    whole = vectors.where(F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < largest)))
    common = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(column) == (common["size"] if common else 0)).where(F.size(column) > 0)


def steps(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a table of whole steps."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * values.reshape(len(column), -1))


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers as Python integers."""
    largest = int(np.abs(x).max(initial=1)) or 1
    rows = EXACT // largest**2
    if not rows:
        whole = np.vectorize(int, otypes=[object])(x)
        return whole.T @ whole
    parts = [x[at : at + rows] for at in range(0, len(x), rows)]
    return sum((part.T @ part).astype(np.int64).astype(object) for part in parts)


def cell_sums(vectors: DataFrame, column: str, cells: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all vectors of ``cells(steps)``, a list of fixed length; each task sends one list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = cells(steps(batch.column(0).slice(at, ROWS)))
                total = part if total is None else total + part
        if total is not None:
            exact = kind != "double"
            values = pa.array([Decimal(v) for v in total], pa.decimal128(38, 0)) if exact else pa.array(total, pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], ["cell", "value"])

    parts = vectors.select(column).mapInArrow(run, f"cell int, value {kind}")
    return [row.value for row in parts.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()]


def scatter(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors there are, their sum, and n squared times their covariance, all exact."""

    def cells(x: np.ndarray) -> np.ndarray:
        with_one = np.concatenate([np.ones((len(x), 1)), x], 1)
        return exact_products(with_one)[np.triu_indices(with_one.shape[1])]

    found = np.array([int(v) for v in cell_sums(vectors, column, cells, "decimal(38,0)")], object)
    if not len(found):
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    size = (int((8 * len(found) + 1) ** 0.5) - 1) // 2
    products = np.zeros((size, size), object)
    products[np.triu_indices(size)] = found
    products = products + np.triu(products, 1).T
    n, total = products[0, 0], products[0, 1:]
    return n, total, n * products[1:, 1:] - np.outer(total, total)


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of an integer matrix without negative eigenvalues; each task takes some of the primes."""
    primes = spectrum.primes_needed(matrix)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                rest = spectrum.polynomial_modulo(matrix, primes[i])
                yield pa.RecordBatch.from_arrays([pa.array([primes[i]], pa.int64()), pa.array([rest.tolist()])], ["prime", "rest"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(primes), 1, tasks).mapInArrow(run, "prime long, rest array<long>").collect()
    return spectrum.combine([(row.prime, np.array(row.rest, object)) for row in rows])


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 32) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Entries are first rounded down to whole steps of 1/64; adding the same number to all of them
    would change no result.  ``deviation`` is the squared distance from the mean times n squared, in steps,
    null if it overflows a long.  ``whitened`` is the vector's place on the component in standard
    deviations, ``explained`` the component's share of the whole variance, and ``identity_error`` the
    largest departure of the whitened covariance from the identity, one value for all.

    Vectors that are null, incomplete, not finite or of another length than most are left out.
    Components without variance can't be whitened and are left out too, so equal vectors, one
    vector and an empty table give no row.  Repeated rows count, and are returned, each time.  Other columns are ignored.

    The driver holds matrices of one vector's length squared, never vectors.
    """
    spark = vectors.sparkSession
    key_type = vectors.schema[key].dataType.simpleString()
    kept = usable(vectors.select(F.col(key).alias("key"), F.col(column).alias("vector")), "vector")
    n, total, matrix = scatter(kept, "vector")
    if not n or not np.trace(matrix):
        return spark.createDataFrame([], f"`{key}` {key_type}, {OUTPUT}")
    roots = spectrum.largest_roots(characteristic_polynomial(spark, matrix), components)
    axes = np.array([v for root, repeats in roots for v in spectrum.null_vectors(matrix, root, repeats)])[:components]
    variances = np.array([root / (1 << spectrum.BITS) for root, repeats in roots for _ in range(repeats)])[:components]
    explained = variances / float(np.trace(matrix))
    projection = (axes / np.sqrt(variances)[:, None]).T
    count = len(variances)

    def from_mean(x: np.ndarray) -> np.ndarray:
        """n times each vector's distance from the mean, exact: in floating point if it fits, else as integers."""
        if int(np.abs(x).max(initial=0)) * n + max(map(abs, total)) < EXACT:
            return n * x - total.astype(np.float64)
        return n * np.vectorize(int, otypes=[object])(x) - total

    def products(x: np.ndarray) -> np.ndarray:
        placed = from_mean(x).astype(np.float64) @ projection
        return (placed.T @ placed).ravel()

    covariance = np.array(cell_sums(kept, "vector", products, "double")).reshape(count, count) / n
    error = float(np.abs(covariance - np.eye(count)).max())

    def squares(distance: np.ndarray) -> list[int | None]:
        if float(np.abs(distance).max(initial=0)) ** 2 * distance.shape[1] < 2**62:
            return (distance.astype(np.int64) ** 2).sum(1).tolist()
        exact = [sum(int(v) ** 2 for v in row) for row in distance]
        return [v if v < 2**63 else None for v in exact]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                size, distance = part.num_rows, from_mean(steps(part.column(1)))
                each = pa.array(np.repeat(np.arange(size), count))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                     pa.array(np.full(size * count, n, np.int64)), pa.array(squares(distance), pa.int64()).take(each),
                     pa.array((distance.astype(np.float64) @ projection).ravel()), pa.array(np.tile(explained, size)),
                     pa.array(np.full(size * count, error))],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.mapInArrow(rows, f"`{key}` {key_type}, {OUTPUT}")
