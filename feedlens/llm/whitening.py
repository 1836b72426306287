"""Whitening embeddings by their leading principal components.

The components are found by Chebyshev-filtered subspace iteration (Zhou and
Saad, 2007). The covariance matrix is never formed: a block of directions Q is
multiplied by it in passes that sum X'(XQ) over the centred rows. A Chebyshev
polynomial in the covariance, built up over a few passes, damps the part of the
spectrum that isn't wanted and leaves the leading directions. QR and a
Rayleigh-Ritz step then turn the block into components, until their residuals
prove that they are right.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import land

#: Entries become whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Passes of a filter, passes that find the lower end of the spectrum, and filters after which to give up.
DEGREE, LOWER, MOST_FILTERS = 10, 12, 60
#: A component is accepted once its residual is at most this share of the largest eigenvalue.
TOLERANCE = 1e-13
#: Vectors that a task multiplies at once.
ROWS = 8192

OUT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


class Components(NamedTuple):
    """Unit eigenvectors of a covariance (columns), their eigenvalues in falling order, and the trace."""

    vectors: np.ndarray
    values: np.ndarray
    trace: float


def whole_numbers(embedding: Column) -> Column:
    """The entries of ``embedding`` on a grid of 1/64, as whole numbers."""
    return F.transform(embedding, lambda c: F.floor(F.lit(SCALE) * c.cast("double")).cast("bigint") + F.lit(SHIFT))


def _usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x`` of every vector that is neither null nor holds a null or non-finite entry."""
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & ~bad).select(F.col("vec_id").cast("bigint"), whole_numbers(F.col("embedding")).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix; all lists have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _product(batches: Iterator[pa.RecordBatch], mean: np.ndarray, block: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's part of X'(XQ), a row per dimension."""
    total = np.zeros_like(block)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            x = _matrix(batch.column("x").slice(start, ROWS)) - mean
            total += x.T @ (x @ block)
    names = ["dimension", *[f"q{i}" for i in range(block.shape[1])]]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, total.T.copy())], names=names)


class Covariance:
    """The covariance of the vectors in column ``x``, applied to a block of directions in one pass over them."""

    def __init__(self, vectors: DataFrame, size: int) -> None:
        self.vectors, self.size = vectors, size
        sums = vectors.select(F.posexplode("x").alias("dimension", "c")).groupBy("dimension").agg(F.sum("c").alias("s"), F.count(F.lit(1)).alias("n")).collect()
        self.n = sums[0].n
        self.sums = [s for _, s in sorted((r.dimension, r.s) for r in sums)]
        self.mean = np.array([s / self.n for s in self.sums])

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        width = block.shape[1]
        schema = "dimension int, " + ", ".join(f"q{i} double" for i in range(width))
        parts = self.vectors.mapInArrow(partial(_product, mean=self.mean, block=block), schema)
        # One row per dimension reaches the driver, however many tasks there were.
        rows = parts.groupBy("dimension").agg(*[F.sum(f"q{i}").alias(f"q{i}") for i in range(width)]).collect()
        return np.array([r[1:] for r in sorted(rows)]) / self.n


def _lower_end(covariance: Covariance, rng: np.random.Generator) -> float:
    """A value near the smallest eigenvalue and hardly above it, from a few Lanczos steps."""
    steps = min(LOWER, covariance.size)
    basis = [rng.standard_normal(covariance.size)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, off = [], []
    for _ in range(steps):
        found = (covariance @ basis[-1][:, None])[:, 0]
        diagonal.append(found @ basis[-1])
        known = np.array(basis)
        for _ in range(2):
            found -= known.T @ (known @ found)
        off.append(np.linalg.norm(found))
        if off[-1] <= 1e-12 * max(map(abs, diagonal)):
            break
        basis.append(found / off[-1])
    small, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(off[: len(diagonal) - 1], 1) + np.diag(off[: len(diagonal) - 1], -1))
    return max(0.0, small[0] - off[-1] * abs(vectors[-1, 0]))


def _filtered(covariance: Covariance, block: np.ndarray, low: float, high: float) -> np.ndarray:
    """``block`` times the Chebyshev polynomial that stays within 1 on [low, high] and grows fast above it."""
    centre, half = (high + low) / 2, (high - low) / 2
    before, now = block, (covariance @ block - centre * block) / half
    for _ in range(DEGREE - 1):
        before, now = now, 2 * (covariance @ now - centre * now) / half - before
        # A common factor keeps the numbers in range and changes no direction.
        size = np.abs(now).max()
        before, now = before / size, now / size
    return now


def leading_components(covariance: Covariance, count: int, seed: int = 1) -> Components:
    """The first ``count`` components of ``covariance``, fewer if it has fewer of positive variance.

    Twice as many directions are carried along, so that the wanted ones are well
    apart from the rest. Raises an error if they don't settle.
    """
    rng = np.random.default_rng(seed)
    width = min(covariance.size, 2 * count)
    identity = np.eye(covariance.size)
    trace = sum(float(np.trace((covariance @ identity[:, i : i + width])[i : i + width])) for i in range(0, covariance.size, width))
    if trace <= 0:
        return Components(np.zeros((covariance.size, 0)), np.zeros(0), 0.0)
    low = _lower_end(covariance, rng) if width < covariance.size else 0.0
    block, _ = np.linalg.qr(rng.standard_normal((covariance.size, width)))
    best = np.inf
    for _ in range(MOST_FILTERS):
        applied = covariance @ block
        values, turn = np.linalg.eigh((block.T @ applied + applied.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, applied = block @ turn, applied @ turn
        residual = np.linalg.norm(applied - block * values, axis=0)[:count].max() / values[0]
        # Rounding ends the descent somewhat above or below the tolerance.
        if residual <= TOLERANCE or best <= 100 * TOLERANCE and residual > best / 2:
            positive = min(count, int((values > 1e-12 * values[0]).sum()))
            return Components(block[:, :positive], values[:positive], trace)
        best = min(best, residual)
        high = max(values[-1], low + 1e-6 * values[0])
        block, _ = np.linalg.qr(_filtered(covariance, block, low, high))
    raise ArithmeticError(f"components still have a residual of {best:.1e} after {MOST_FILTERS} filters")


def _whitened(
    batches: Iterator[pa.RecordBatch], n: int, sums: list[int], mean: np.ndarray, projection: np.ndarray, explained: np.ndarray, error: float
) -> Iterator[pa.RecordBatch]:
    count = len(explained)
    # Whole-number arithmetic of any length where 64 bits could overflow.
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            x = _matrix(part.column("x"))
            widest = max(abs(int(x.max()) * n - min(sums)), abs(int(x.min()) * n - max(sums)), 1)
            kind = np.int64 if widest < 2**31 and x.shape[1] * widest**2 < 2**63 else object
            away = x.astype(kind) * n - np.array(sums, dtype=kind)
            deviation = (away * away).sum(axis=1)
            rows = part.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("vec_id").take(pa.array(np.repeat(np.arange(rows), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, n)),
                    pa.array(np.repeat(deviation, count).tolist(), pa.int64()),
                    pa.array(((x - mean) @ projection).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * count, error)),
                ],
                names=[f.split()[0] for f in OUT.split(", ")],
            )


def whiten(embeddings: DataFrame, count: int = 16) -> DataFrame:
    """Whiten ``embeddings`` (``vec_id``, ``embedding``) by their first ``count`` principal components.

    Vectors that are null or hold null or non-finite entries are left out; so
    are those whose length isn't the most frequent one (the longest, among
    ties). The others are put on a grid of 1/64. Mean and components come from
    the distinct vectors, so copies don't count more than once.

    Returns one row per vector and component: ``vec_id``, ``component`` (from
    1), ``n`` (distinct vectors), ``deviation`` (squared distance from the mean,
    times n squared, on the grid of whole numbers; an error if it exceeds 64
    bits), ``whitened`` (the coordinate, with unit variance over the distinct
    vectors), ``explained`` (the component's share of the variance) and
    ``identity_error``, how far the covariance of all coordinates is from the
    identity at most. Components without variance are left out, so one distinct
    vector or an empty table gives no rows. Repeated rows are all returned.
    Other columns are ignored.
    """
    usable = _usable(embeddings)
    lengths = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    if not lengths or not lengths[0]["size"]:
        return embeddings.sparkSession.createDataFrame([], OUT)
    size = lengths[0]["size"]
    usable = usable.where(F.size("x") == size)
    covariance = Covariance(land(usable.select("x").distinct(), "distinct-vectors"), size)
    found = leading_components(covariance, min(count, size))
    if not len(found.values):
        return embeddings.sparkSession.createDataFrame([], OUT)
    projection = found.vectors / np.sqrt(found.values)
    error = float(np.abs(projection.T @ (covariance @ projection) - np.eye(len(found.values))).max())
    step = partial(
        _whitened, n=covariance.n, sums=covariance.sums, mean=covariance.mean, projection=projection, explained=found.values / found.trace, error=error
    )
    return usable.mapInArrow(step, OUT)
