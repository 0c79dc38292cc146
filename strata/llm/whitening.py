"""Whitening of embeddings with covariances recovered from squares alone.

Vectors are put on an integer grid, so every sum is exact.  One pass adds up the
squares of each centred dimension and of each centred sum of two dimensions.  As
var(a + b) = var(a) + var(b) + 2 cov(a, b), the differences of these variances give all
covariances without a product of two dimensions.  The small matrix of them is taken
apart into eigenvectors, on which each vector is then projected with unit variance.

What leaves a task is one number for each pair of dimensions, however many rows it read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Grid steps in 1.0, and the shift that keeps usual entries positive.
GRID, SHIFT = 1024, 100_000
#: Larger entries would not leave room for exact sums; no embedding has them.
MAX_ENTRY = 2.0**30
#: Components whose variance is a smaller share of the largest are rounding errors.
LEAST_SHARE = 1e-10
CHUNK_ROWS = 4096


@dataclass
class Whitening:
    """``rows`` fitted, exact ``sums`` of their grid values, and the components by falling variance."""

    rows: int
    sums: list[int]
    components: np.ndarray  # one unit vector a column
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance that each component holds."""
        return self.variances / self.total_variance if len(self.variances) else self.variances


def _usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector has only finite entries and, if given, the right size."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < MAX_ENTRY))
    right = F.size(vector) > 0 if size is None else F.size(vector) == F.lit(size or -1)
    return vector.isNotNull() & finite & right


def _grid(vectors: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Grid values of the vectors as matrices of up to CHUNK_ROWS rows."""
    for at in range(0, len(vectors), CHUNK_ROWS):
        flat = vectors.slice(at, CHUNK_ROWS).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield np.floor(GRID * flat).astype(np.int64).reshape(-1, size) + SHIFT


def _sum_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(size, object)
        for batch in batches:
            for x in _grid(batch.column(0), size):
                count += len(x)
                total += x.sum(0)
        numbers = pa.array([count, *(int(t) for t in total)], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, size, dtype=np.int32)), numbers], ["dimension", "total"])

    return rows


def _square_rows(centre: np.ndarray):
    """Sums of squares: of dimension a where a equals b, otherwise of the sum of a and b."""
    size = len(centre)
    first, second = np.triu_indices(size)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(first), object)
        for batch in batches:
            for x in _grid(batch.column(0), size):
                y = x - centre
                if 4 * int(np.abs(y).max(initial=0)) ** 2 * len(y) >= 2**63:
                    y = y.astype(object)  # slower, and exact at any size
                parts = []
                for a in range(size):
                    both = y[:, a:] + y[:, a : a + 1]
                    both[:, 0] = y[:, a]
                    parts.append((both * both).sum(0))
                total += np.concatenate(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first.astype(np.int32)), pa.array(second.astype(np.int32)), pa.array([int(t) for t in total], pa.decimal128(38, 0))], ["a", "b", "total"])

    return rows


def _covariance(rows: int, offsets: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariances, each rounded once, from exact sums of squares around a centre that the mean is ``offsets / rows`` away from."""
    size = len(offsets)
    variance = {(a, b): rows * square - (offsets[a] + (offsets[b] if a != b else 0)) ** 2 for (a, b), square in squares.items()}
    found = np.zeros((size, size))
    for (a, b), v in variance.items():
        found[a, b] = found[b, a] = v / rows**2 if a == b else (v - variance[a, a] - variance[b, b]) / (2 * rows**2)
    return found


def fit(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Fit on all usable vectors of ``column``: no null or non-finite entry, and the size that most rows have.

    There are fewer components if the vectors don't vary in more directions, and none
    if no vector is usable.
    """
    usable = vectors.select(F.col(column).alias("v")).where(_usable(F.col("v")))
    usual = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    size = usual["size"]
    usable = usable.where(F.size("v") == size)
    sums = {r.dimension: int(r.total) for r in usable.mapInArrow(_sum_rows(size), "dimension int, total decimal(38,0)").groupBy("dimension").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    rows, totals = sums[-1], [sums[i] for i in range(size)]
    centre = [t // rows for t in totals]
    squares = usable.mapInArrow(_square_rows(np.array(centre, np.int64)), "a int, b int, total decimal(38,0)").groupBy("a", "b").agg(F.sum("total").cast("decimal(38,0)").alias("total"))
    found = {(r.a, r.b): int(r.total) for r in squares.toLocalIterator()}
    covariance = _covariance(rows, [t - rows * c for t, c in zip(totals, centre)], found)
    values, directions = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > values.max() * LEAST_SHARE]
    directions = directions[:, kept]
    if kept:  # either sign would do; the largest entry decides, so that reruns agree
        directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(len(kept))])
    return Whitening(rows, totals, directions, values[kept], float(np.trace(covariance)))


def _white_rows(model: Whitening, names: list[str], column: str):
    size = len(model.sums)
    centre = np.array([s // model.rows for s in model.sums], np.int64)
    offset = [s - model.rows * int(c) for s, c in zip(model.sums, centre)]
    rest = np.array([o / model.rows for o in offset])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white, deviation = [np.zeros((0, len(model.variances)))], []
            for x in _grid(batch.column(names.index(column)), size):
                y = x - centre
                white.append((y - rest) @ model.components / np.sqrt(model.variances))
                small = size * (model.rows * (int(np.abs(y).max(initial=0)) + 1)) ** 2 < 2**63
                far = model.rows * (y if small else y.astype(object)) - np.array(offset, np.int64 if small else object)
                deviation.extend(int(d) for d in (far * far).sum(1))
            flat = np.concatenate(white)
            cuts = pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(cuts, pa.array(flat.ravel()))
            exact = pa.array([d if d < 10**38 else None for d in deviation], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, exact, lists], [*names, "deviation", "whitened"])

    return rows


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Return the usable rows with ``whitened``, their values on the components, and ``deviation``.

    ``deviation`` is the sum over dimensions of (rows * value - sum) ** 2, exactly, for
    grid values; null from 1e38 on.  Both names are taken over if ``vectors`` has them
    already; all other columns stay.
    """
    rows = vectors.drop("deviation", "whitened").where(_usable(F.col(column), len(model.sums)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_white_rows(model, rows.columns, column), f"{schema}, deviation decimal(38,0), whitened array<double>")


def _moment_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            white = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            white = np.column_stack((white, np.ones(len(white))))
            total += white.T @ white
        at = np.arange(total.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "total"])

    return rows


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of the ``whitened`` column, measured on its rows, and the identity matrix."""
    if not components:
        return 0.0
    found = whitened.select("whitened").mapInArrow(_moment_rows(components), "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    moments = np.zeros((components + 1) ** 2)
    for r in found:
        moments[r["at"]] = r["total"]
    moments = moments.reshape(components + 1, -1) / max(moments[-1], 1)
    mean = moments[-1, :-1]
    return float(np.abs(moments[:-1, :-1] - np.outer(mean, mean) - np.eye(components)).max())
