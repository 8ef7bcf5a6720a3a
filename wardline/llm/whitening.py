"""Whitening of embeddings along their leading principal components, found by spectrum slicing.

The covariance is summed exactly in whole numbers, so its digits don't depend on how rows are dealt to
tasks or on how far the vectors lie from the origin. Only its one number per pair of dimensions reaches
the driver. There, the signs in the LDLᵀ decomposition of the covariance less a shift tell how many
eigenvalues lie above that shift: halving intervals by these counts isolates each leading eigenvalue,
Rayleigh quotient iteration converges to it within a few steps, and the counts on both sides of the
result certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from wardline.llm.common import saved, vector_rows

COMPONENTS = 8


def fixed_point(vector: Column, scale: int) -> Column:
    """Vectors of numbers as whole multiples of ``1 / scale``, rounded down; null unless all numbers are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the entries beside it of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues exceed it: the positive pivots of LDLᵀ less the shift."""
    tiny = np.finfo(float).eps ** 2 * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for entry, side in zip(diagonal[1:], beside):
        pivot = entry - shifts - side * (side / np.where(np.abs(pivot) < tiny, -tiny, pivot))
        count += pivot > 0
    return count


def leading_components(covariance: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero but for rounding are left out. Of equal eigenvalues any orthogonal vectors
    are returned.
    """
    size = len(covariance)
    many = min(many, size)
    if not many or not covariance.any():
        return np.empty(0), np.empty((0, size))
    lines = tridiagonal(covariance)
    norm = np.abs(covariance).sum(1).max()
    close = 8 * size * np.finfo(float).eps * norm
    number = np.arange(1, many + 1)
    low, high = np.full(many, -norm - close), np.full(many, norm + close)
    while True:
        alone = (eigenvalues_above(*lines, low) == number) & (eigenvalues_above(*lines, high) == number - 1)
        open_ = (high - low > close) & ~(alone & (high - low < norm / 100))
        if not open_.any():
            break
        middle = (low + high) / 2
        above = eigenvalues_above(*lines, middle) >= number
        low, high = np.where(open_ & above, middle, low), np.where(open_ & ~above, middle, high)

    values, vectors = [], np.empty((0, size))
    for k in range(many):
        shift = (low[k] + high[k]) / 2
        vector = np.random.default_rng(k).normal(size=size)
        for _ in range(200):
            # a shift that is an eigenvalue to the last digit can't be solved for, one beside it can
            vector = np.linalg.solve(covariance - (shift + close) * np.eye(size), vector)
            for _ in range(2):
                vector = vector - (vectors @ vector) @ vectors
            vector /= np.linalg.norm(vector)
            value = vector @ covariance @ vector
            error = np.linalg.norm(covariance @ vector - value * vector)
            inside = low[k] - close <= value - error and value + error <= high[k] + close
            if inside and error <= close:
                break
            # an eigenvalue is within the error: inside the interval it can only be the wanted one
            shift = value
            if not inside:
                shift = (low[k] + high[k]) / 2
                if eigenvalues_above(*lines, np.array([shift]))[0] > k:
                    low[k] = shift
                else:
                    high[k] = shift
                shift = (low[k] + high[k]) / 2
        beyond, within = eigenvalues_above(*lines, np.array([value + 2 * close, value - 2 * close]))
        if not beyond <= k < within:
            raise ArithmeticError(f"eigenvalue {k + 1} isn't certain: {beyond} lie above {value}, {within} at or above")
        if value <= close:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` of whole numbers, exact at any size."""
    # doubles hold whole numbers up to 2**53, and their products are fast
    exact = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * len(a) < 2**53
    kind = np.float64 if exact else object
    return a.astype(kind).T @ b.astype(kind)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> dict[int, int]:
    """The whole numbers that ``part`` finds for the vectors of each batch, summed by their place."""
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list[int] = []
        for batch in batches:
            if batch.num_rows:
                own = [int(x) for x in part(vector_rows(batch["vector"])).ravel()]
                total = [a + b for a, b in zip(total, own)] if total else own
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total, pa.decimal128(38, 0))], ["place", "total"])

    found = rows.select("vector").mapInArrow(emit, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return {row.place: int(row.total) for row in found.collect()}


@dataclass
class Whitening:
    """The components of vectors of one length. Their mean is ``centre + rest / n``, exactly."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def from_mean(self, vectors: np.ndarray) -> np.ndarray:
        """n times the distance of each vector from the mean, exactly."""
        near = vectors - self.centre
        exact = (self.n * (float(np.abs(near).max(initial=0)) + 1)) ** 2 * max(len(self.rest), 1) < 2**63
        return near.astype(np.int64 if exact else object) * self.n - self.rest


def fit(rows: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Fits the components of the whole-number vectors in ``rows``, all of one length."""
    found = _summed(rows, lambda vectors: np.append(len(vectors), exact_product(np.ones((len(vectors), 1), np.int64), vectors)))
    n, sums = found.get(0, 0), [found[k] for k in range(1, len(found))]
    # products are taken from the nearest whole number to the mean, and the rest is put right below
    centre = np.array([round(total / n) for total in sums], np.int64)
    rest = [total - n * int(c) for total, c in zip(sums, centre)]
    found = _summed(rows, lambda vectors: exact_product(vectors - centre, vectors - centre)) if sums else {}
    covariance = np.array([[(n * found[i * length + j] - a * b) / n**2 for j, b in enumerate(rest)]
                           for i, a in enumerate(rest)]).reshape(len(rest), len(rest))
    return Whitening(n, centre, np.array(rest, np.int64), *leading_components(covariance, components), float(np.trace(covariance)))


def _whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            away = found.from_mean(vector_rows(batch["vector"]))
            lines = (away.astype(np.float64) / found.n) @ found.vectors.T / np.sqrt(found.values)
            whitened = pa.ListArray.from_arrays(
                pa.array(np.arange(len(lines) + 1) * lines.shape[1], pa.int32()), pa.array(lines.ravel()))
            squares = pa.array([int(x) for x in (away * away).sum(1)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch["row"], squares, whitened], ["row", "deviation", "whitened"])

    schema = T.StructType([rows.schema["row"], T.StructField("deviation", T.DecimalType(38, 0)),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, many: int) -> float:
    """Largest difference between the covariance of the vectors in ``whitened`` and the identity."""
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((many + 1, many + 1))
        for batch in batches:
            lines = np.column_stack([np.ones(batch.num_rows), vector_rows(batch["whitened"])])
            total += lines.T @ lines
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    sums = whitened.select("whitened").mapInArrow(emit, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros((many + 1) ** 2)
    for row in sums.collect():
        total[row.place] = row.total
    total = total.reshape(many + 1, -1) / max(total[0], 1)
    # the vectors come centred, so that their mean is zero but for rounding
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(many)).max(initial=0))


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``rows`` with their whole-number ``vector`` (array of long) replaced by what whitening finds.

    Follow the other columns: ``n`` (vectors fitted on), ``deviation`` (exact sum of squares of n times
    the vector less the sums of all), ``whitened`` (one number for each leading component: mean 0,
    variance 1, not correlated), ``explained`` (share of the variance of each) and ``identity_error``
    (largest entry of the covariance of ``whitened`` less the identity). Columns with these names are
    replaced; at least one other column must tell the vectors apart.

    Rows whose vector is null or holds a null are left out. Repeated rows count as often as they occur.
    Vectors of each length are whitened by themselves. There are fewer components where the vectors
    vary in fewer directions, and none for a single vector; an empty table gives an empty table.
    """
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    kept = rows.where(F.forall("vector", lambda x: x.isNotNull())).select(
        F.struct(*[c for c in rows.columns if c.lower() not in (*added, "vector")]).alias("row"),
        F.col("vector").cast("array<long>").alias("vector"))
    lengths = [row[0] for row in kept.select(F.size("vector")).distinct().collect()] or [0]
    found = None
    for length in sorted(lengths):
        own = kept.where(F.size("vector") == length)
        model = fit(own.select("vector"), length, components)
        part = saved(_whitened(own, model), "whitened")
        part = part.select(
            "row", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
            F.lit((model.values / (model.trace or 1)).tolist()).cast("array<double>").alias("explained"),
            F.lit(identity_error(part, len(model.values))).alias("identity_error"))
        found = part if found is None else found.union(part)
    return found.select("row.*", *added)
