"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The right singular vectors of the centred rows X are the principal components, the singular values their
deviations.  They come from alternating products: X with a few directions, and its transpose with the result.  Tasks return
sums of a fixed size, never anything as long as the table.  Each step's directions are made orthogonal to all
earlier ones, on both sides.  In these two bases X is a small block-bidiagonal matrix, whose singular value
decomposition is a matter of moments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Directions that one pass over the rows follows.  1 is the plain method; more of them save passes.
BLOCK = 8

#: A deviation below this share of all spread is rounding error.
FLAT = 1e-7

#: Rows that a task multiplies at once.
ROWS = 4096


@dataclass
class Whitening:
    """Number and sums of the rows, their total variance, and their components with variances, the largest first."""

    rows: int
    sums: np.ndarray
    total_variance: float
    components: np.ndarray
    variances: np.ndarray

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates: one row for each vector, one column for each component."""
        return (vectors - self.sums / self.rows) @ (self.components / np.sqrt(self.variances)[:, None]).T


def _matrix(vectors: pa.ListArray, size: int | None) -> np.ndarray:
    """Vectors as rows of doubles; all must have ``size`` entries, or as many as the first one."""
    lengths = np.diff(np.asarray(vectors.offsets))
    if (lengths != (lengths[0] if size is None else size)).any():
        raise ValueError("vectors differ in length")
    return np.asarray(vectors.flatten()).astype(float).reshape(len(vectors), -1)


def sum_over_rows(vectors: DataFrame, name: str, work: Callable[[np.ndarray], np.ndarray], size: int | None = None) -> np.ndarray:
    """The sum of what ``work`` makes of some rows at a time: a flat array whose length doesn't depend on them."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (work(_matrix(batch.column(0).slice(i, ROWS), size)) for batch in batches for i in range(0, batch.num_rows, ROWS))
        total = next(parts, None)
        if total is not None:
            for part in parts:
                total = total + part
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    parts = vectors.select(name).mapInArrow(each, "place bigint, part double")
    found = parts.groupBy("place").agg(F.sum("part").alias("total")).collect()
    return np.array([total for _, total in sorted(found)])


def fit_whitening(vectors: DataFrame, name: str = "vector", components: int = 8, block: int = BLOCK) -> Whitening:
    """Mean and leading principal components of a column of arrays of finite numbers, all of one length.

    Steps go on until the components have settled to double precision, at the latest when the directions span all
    dimensions.  A direction without spread is no component, so there may be fewer than asked for; without rows
    there are none.  Vectors of different lengths are an error.
    """
    found = sum_over_rows(vectors, name, lambda x: np.array([*x.sum(axis=0), len(x)]))
    if len(found) < 2:
        return Whitening(0, np.zeros(0), 0.0, np.zeros((0, 0)), np.zeros(0))
    sums, rows, size = found[:-1], int(found[-1]), len(found) - 1
    mean = sums / rows
    step = np.linalg.qr(np.random.default_rng(1).standard_normal((size, min(block, size))))[0]
    right = step  # V
    left = images = np.zeros((size, 0))  # U is as long as the table, so it is kept as W with U = X W; and X'U
    while True:
        wide = step.shape[1]

        def products(x: np.ndarray, directions: np.ndarray = np.hstack([step, left]), wide: int = wide) -> np.ndarray:
            x = x - mean
            p = x @ directions
            return np.concatenate([(x.T @ p[:, :wide]).ravel(), (p.T @ p[:, :wide]).ravel(), [np.vdot(x, x)]])

        got = sum_over_rows(vectors, name, products, size)
        image, inner, spread = got[: size * wide].reshape(size, wide), got[size * wide : -1].reshape(-1, wide), got[-1]
        shared = inner[wide:]  # what the new columns X V have in common with U
        squares, turn = np.linalg.eigh(inner[:wide] - shared.T @ shared)
        real = squares > FLAT**2 * spread
        turn = turn[:, real] / np.sqrt(squares[real])
        left, images = np.hstack([left, (step - left @ shared) @ turn]), np.hstack([images, (image - images @ shared) @ turn])
        if not images.shape[1]:
            return Whitening(rows, sums, spread / rows, np.zeros((0, size)), np.zeros(0))
        mixture, deviations, axes = np.linalg.svd(images.T @ right)  # U'XV
        rest = images
        for _ in range(2):  # once leaves rounding errors
            rest = rest - right @ (right.T @ rest)
        open_part = np.linalg.norm(rest @ mixture[:, :components], axis=0).max()
        following, lengths, _ = np.linalg.svd(rest[:, rest.shape[1] - turn.shape[1] :], full_matrices=False)
        step = following[:, lengths > 1e-14 * deviations[0]][:, : size - right.shape[1]]
        if open_part <= 1e-14 * deviations[0] or not step.shape[1]:
            break
        right = np.hstack([right, step])
    kept = min(components, int((deviations > FLAT * np.sqrt(spread)).sum()))
    return Whitening(rows, sums, spread / rows, axes[:kept] @ right.T, deviations[:kept] ** 2 / rows)


def whiten(vectors: DataFrame, model: Whitening, name: str = "vector", to: str = "whitened") -> DataFrame:
    """Add ``to``, each vector's whitened coordinates; other columns stay as they are."""
    place, size = vectors.columns.index(name), len(model.sums)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                found = model.coordinates(_matrix(part.column(place), size))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(found), pa.list_(pa.float64()))], [*part.schema.names, to])

    return vectors.mapInArrow(work, T.StructType([*vectors.schema.fields, T.StructField(to, T.ArrayType(T.DoubleType()))]))


def identity_error(vectors: DataFrame, model: Whitening, name: str = "vector") -> float:
    """How far the whitened coordinates' covariance is from the identity, at its worst entry; 0 without components."""
    if not len(model.variances):
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        found = model.coordinates(x)
        return np.concatenate([found.sum(axis=0), (found.T @ found).ravel()])

    got, k = sum_over_rows(vectors, name, moments, len(model.sums)) / model.rows, len(model.variances)
    return float(np.abs(got[k:].reshape(k, k) - np.outer(got[:k], got[:k]) - np.eye(k)).max())
