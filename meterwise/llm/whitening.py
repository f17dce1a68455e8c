"""Whitening of vectors by their strongest principal components.

The components come from Chebyshev-filtered subspace iteration.  A block of
trial directions is multiplied by a polynomial in the covariance that damps the
unwanted end of the spectrum, is made orthonormal and turned onto the best
eigenvectors within it, until their residuals certify them.  The covariance is
never built: each product is one distributed pass over the centred vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.vectors import matrix, usable
from meterwise.session import staged

#: Residual of a component over the largest variance at which it counts as found in double precision.
TOLERANCE = 1e-13
DEGREE = 12
#: Tasks that add up the partial results of a pass; the driver gets one matrix from each.
ADDING_TASKS = 8


@dataclass(frozen=True)
class Whitening:
    """``components`` are unit columns by falling variance; ``explained`` is their share of all variance.

    ``count`` and ``sums`` are of the vectors learnt from.  ``identity_error`` is the largest
    absolute entry of the whitened vectors' covariance minus the identity.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


def summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], dtype: type = np.float64) -> np.ndarray | None:
    """The sum of ``measure(block of rows)`` over all rows, added up within tasks first; None without rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(measure(matrix(batch.column(0), dtype)) for batch in batches if len(batch))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(np.frombuffer(body, dtype) for batch in batches for body in batch.column(0).to_pylist())

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        out = None
        for part in parts:
            out = part if out is None else out + part
        if out is not None:
            yield pa.RecordBatch.from_arrays([pa.array([out.astype(dtype).tobytes()], pa.binary())], ["body"])

    parts = vectors.mapInArrow(partial, "body binary").repartition(ADDING_TASKS).mapInArrow(add, "body binary").collect()
    return sum(np.frombuffer(row.body, dtype) for row in parts) if parts else None


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32, seed: int = 1) -> Whitening:
    """Learn the whitening from all usable vectors of ``column``; repeated rows count as often as they occur.

    Vectors that are NULL, empty or hold NULL or non-finite entries are left
    out; the others must have one length.  Sums of whole numbers are exact.
    Directions without variance give no component, so one vector, or none, has
    no components at all.
    """
    whole = vectors.schema[column].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    rows = staged(vectors.where(usable(column)).select(column), "vectors")
    sizes = rows.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    size = sizes[1] or 0
    if size != (sizes[0] or 0):
        raise ValueError(f"vectors of {sizes[0]} to {size} entries cannot be whitened together")
    found = summed(rows, lambda x: np.append(x.sum(axis=0), len(x)), np.int64 if whole else np.float64) if size else [0]
    count, sums = int(found[-1]), np.array(found[:-1])
    mean = sums / max(count, 1)

    def times_covariance(block: np.ndarray) -> np.ndarray:
        """The covariance of the centred rows times ``block``: one pass."""
        return summed(rows, lambda x: ((x - mean).T @ ((x - mean) @ block)).ravel()).reshape(block.shape) / count

    variance = float(summed(rows, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / count if count else 0.0
    if not variance:
        return Whitening(count, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0), 0.0)
    values, basis = _leading_eigenvectors(times_covariance, size, min(components, size), seed)
    kept = values > values[0] * size * np.finfo(float).eps
    values, basis = values[kept], basis[:, kept]
    scaled = basis / np.sqrt(values)
    error = np.abs(scaled.T @ times_covariance(scaled) - np.eye(len(values))).max()
    return Whitening(count, sums, basis, values, values / variance, float(error))


def _leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their eigenvectors, for ``product(block)`` = covariance @ block."""
    width = min(size, wanted + 3 * wanted // 4 + 1)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, width)))[0]
    while True:
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if residuals.max() <= TOLERANCE * values[0]:
            return values[:wanted], block[:, :wanted]
        # Chebyshev polynomials stay within 1 on [0, the block's least value] and grow fast above it.
        half = max(values[-1], TOLERANCE * values[0]) / 2
        before, block = block, image / half - block
        for _ in range(DEGREE - 1):
            before, block = block, 2 * (product(block) / half - block) - before
            scale = np.abs(block).max()
            before, block = before / scale, block / scale
        block = np.linalg.qr(block)[0]


def whitened(model: Whitening, column: str = "embedding") -> Column:
    """A usable vector's whitened coordinates, one for each component."""
    scaled = model.components / np.sqrt(model.variances)
    mean = model.mean

    def project(vectors: pa.Array) -> pa.Array:
        values = (matrix(vectors) - mean) @ scaled if len(vectors) else np.zeros((0, scaled.shape[1]))
        borders = np.arange(len(vectors) + 1, dtype=np.int32) * scaled.shape[1]
        return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(values.ravel()))

    return F.arrow_udf(project, "array<double>")(column)


def whitened_vectors(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row for each vector of whole numbers and component, the strongest numbered 1.

    ``deviation`` is the squared distance from the mean times ``n`` squared, exact
    for whole numbers; it raises an error where it exceeds a 64-bit number.
    """
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    count = F.lit(model.count).cast("long")
    apart = F.zip_with("embedding", sums, lambda x, s: (count * x - s) * (count * x - s))
    rows = vectors.select(
        "vec_id",
        count.alias("n"),
        F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x).alias("deviation"),
        F.posexplode(whitened(model)).alias("place", "whitened"),
    )
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
