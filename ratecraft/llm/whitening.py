"""Whitening of embedding vectors by shifted Cholesky QR.

Centred rows ``X`` are never gathered.  Each pass sums their Gram matrix over
all tasks, takes its Cholesky factor and from then on reads the rows through
a triangular solve with it, until they are orthonormal.  The product ``R`` of
the factors is small, and its singular values and vectors are those of ``X``,
with an accuracy that the Gram matrix of ``X`` alone would halve.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 6
#: Directions with less than this part of the largest standard deviation hold rounding errors only.
NO_SPREAD = 1e-11
#: Rows are orthonormal once their Gram matrix is this close to the identity.
ORTHONORMAL = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Centre of the fitted vectors, and their components by falling variance.

    The centre is ``pivot + offset``: a value near the mean, exact to
    subtract, and the small rest.  ``components`` holds one unit vector per
    row; there are fewer than dimensions where the vectors don't spread.
    """

    n: int
    pivot: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.pivot - self.offset


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and holds finite numbers only."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where((F.size(column) > 0) & finite)


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum over all rows of a matrix that ``measure`` makes of each batch of them.

    Tasks send their own sums one matrix row at a time, other tasks add up
    equal rows, and only the finished matrix reaches the driver.
    """
    def own_sums(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), pa.array([row.tobytes() for row in total], pa.binary())],
                names=["line", "sums"])

    def all_sums(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[line] = totals.get(line, 0) + np.frombuffer(sums.as_buffer())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int64()), pa.array([v.tobytes() for v in totals.values()], pa.binary())],
            names=["line", "sums"])

    kind = "line long, sums binary"
    lines = vectors.mapInArrow(own_sums, kind).repartition("line").mapInArrow(all_sums, kind).collect()
    return np.stack([np.frombuffer(r.sums) for r in sorted(lines)]) if lines else None


def _mean(vectors: DataFrame, pivot: np.ndarray | float) -> tuple[int, np.ndarray]:
    """Number of rows, and their mean distance from a pivot."""
    sums = _total(vectors, lambda x: np.append((x - pivot).sum(0), len(x))[None])
    return (0, np.zeros(0)) if sums is None else (int(sums[0, -1]), sums[0, :-1] / sums[0, -1])


def covariance(rows: DataFrame, column: str) -> np.ndarray:
    """Covariance matrix of a column of equally long vectors, centred first, with the divisor n."""
    vectors = rows.select(F.col(column).cast("array<double>"))
    n, pivot = _mean(vectors, 0.0)
    if not n:
        return np.zeros((0, 0))
    offset = _mean(vectors, pivot)[1]
    return _total(vectors, lambda x: (x - pivot - offset).T @ (x - pivot - offset)) / n


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular factor of a Gram matrix, shifted as far as rounding errors demand."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit_whitening(rows: DataFrame, column: str = "embedding") -> Whitening:
    """Find the principal components of all vectors of a column.

    Vectors are equally long and finite, see ``usable_vectors``.  Without rows,
    or if all are equal, there are no components.
    """
    vectors = rows.select(F.col(column).cast("array<double>"))
    n, pivot = _mean(vectors, 0.0)
    offset = _mean(vectors, pivot)[1] if n else pivot
    size = len(pivot)
    factor, spread = np.eye(size), 0.0
    for step in range(MAX_PASSES if n else 0):
        def gram(x: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            solved = np.linalg.solve(factor.T, (x - pivot - offset).T)
            return solved @ solved.T

        found = _total(vectors, gram)
        if step == 0:
            spread = float(np.trace(found))
            if not spread:
                break
        # The first shift keeps the factor definite whatever the vectors; later Gram matrices are near the identity.
        shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps * spread if step == 0 else 0.0
        factor = _factor(found, min(shift, 1e-6 * spread)) @ factor
        if step and np.abs(found - np.eye(size)).max() < ORTHONORMAL * size:
            break
    if not spread:
        return Whitening(n, pivot, offset, np.zeros((0, size)), np.zeros(0), 0.0)
    _, deviations, components = np.linalg.svd(factor)
    held = deviations > NO_SPREAD * deviations[0]
    return Whitening(n, pivot, offset, components[held], deviations[held] ** 2 / n, spread / n)


def whiten(rows: DataFrame, fitted: Whitening, column: str = "embedding", size: int | None = None,
           name: str = "whitened") -> DataFrame:
    """All columns and ``name``: the vector along the first ``size`` components, each of variance 1.

    A null vector stays null; a column that already has the new name is replaced.
    """
    axes = (fitted.components[:size] / np.sqrt(fitted.variances[:size])[:, None]).T
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() != name.lower()]
    source = rows.select(*kept, F.col(f"`{column}`").cast("array<double>").alias(name))

    def run(batches):
        for batch in batches:
            vectors = batch.column(batch.num_columns - 1)
            known = vectors.is_valid()
            matrix = _matrix(vectors.drop_null())
            found = fitted.centred(matrix) @ axes if len(matrix) else np.zeros(0)
            ends = np.append(0, np.cumsum(known.to_numpy(zero_copy_only=False))) * axes.shape[1]
            new = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()),
                                           mask=pc.invert(known))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], new], names=batch.schema.names)

    return source.mapInArrow(run, source.schema)
