"""Whitened principal components of embedding vectors.

Entries are first put on a fixed grid of whole numbers, so counts, sums and deviations are
exact.  The components come from the distinct vectors on that grid, in three steps:

- Each task keeps the spectrum (eigenvalues and eigenvectors) of the rows that it has seen and
  adds rows by centred rank-one updates: the new eigenvalues are the roots of a secular
  equation, after directions that do not change have been set aside (deflation).
- The spectra of the tasks are combined by further rank-one updates, a few at a time.
- All rows are projected on the directions found, and a Rayleigh-Ritz step on their exact
  covariance in that basis gives the components to the precision of a double.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table, staged

COMPONENTS = 16
GRID = 64
OFFSET = 1_000_000

# States of tasks that one task combines.
_FAN_IN = 16
_EPS = np.finfo(np.float64).eps


@dataclass
class Spectrum:
    """Mean and scatter of the rows so far, the scatter as eigenvalues and eigenvectors."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> "Spectrum":
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, count: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add ``count`` vectors with this mean, where ``rows.T @ rows`` is their own scatter."""
        total = self.count + count
        for row in rows:
            self._update(row)
        self._update((mean - self.mean) * np.sqrt(self.count * count / total))
        self.mean = self.mean + (mean - self.mean) * (count / total)
        self.count = total

    def add_block(self, block: np.ndarray) -> None:
        """Add vectors, reduced to at most as many rows as they have entries."""
        mean = block.mean(axis=0)
        self.add(len(block), mean, np.linalg.qr(block - mean, mode="r"))

    def _update(self, row: np.ndarray) -> None:
        """Add the outer product of ``row`` to the scatter."""
        order = np.argsort(self.values)
        poles, basis = self.values[order], self.vectors[:, order]
        weights = row @ basis
        length = np.linalg.norm(weights)
        least = 8 * _EPS * max(poles[-1], length**2)
        # Of two directions with equal values, turn one so that the row has no part in it.
        for k in np.flatnonzero(np.diff(poles) <= least).tolist():
            both = np.hypot(weights[k], weights[k + 1])
            if both:
                cos, sin = weights[k + 1] / both, weights[k] / both
                one, other = basis[:, k].copy(), basis[:, k + 1].copy()
                basis[:, k], basis[:, k + 1] = cos * one - sin * other, sin * one + cos * other
                weights[k], weights[k + 1] = 0.0, both
        moving = np.abs(weights) * length > least
        if moving.any():
            values, turn = _secular(poles[moving], weights[moving])
            poles[moving] = values
            basis[:, moving] = basis[:, moving] @ turn
        self.values, self.vectors = poles, basis


def _secular(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(poles) + outer(weights, weights)``.

    ``poles`` rise strictly and no weight is zero.  Each root of the secular equation lies
    between two poles and is found as a distance from the nearer one, so that it keeps its
    leading digits however close it is.
    """
    squares = weights**2
    gaps = np.append(np.diff(poles), squares.sum())
    middle = poles + gaps / 2
    left = 1 + (squares[:, None] / (poles[:, None] - middle)).sum(axis=0) >= 0
    left[-1] = True
    nearest = np.arange(len(poles)) + ~left
    sign = np.where(left, 1.0, -1.0)
    away = poles[:, None] - poles[nearest]
    # Halve the range of the logarithm of the distance.
    width = np.where(np.arange(len(poles)) == len(poles) - 1, gaps, gaps / 2)
    high = np.log(width)
    low = high - 160.0
    for _ in range(62):
        half = (low + high) / 2
        value = 1 + (squares[:, None] / (away - sign * np.exp(half))).sum(axis=0)
        nearer = (value >= 0) == left
        high, low = np.where(nearer, half, high), np.where(nearer, low, half)
    step = sign * np.exp((low + high) / 2)
    # Weights that have exactly these roots give eigenvectors at right angles.
    apart = step - away
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1.0)
    exact = np.sign(weights) * np.sqrt(np.abs(np.prod(apart / between, axis=1)))
    turn = exact[:, None] / apart
    return poles[nearest] + step, turn / np.linalg.norm(turn, axis=0)


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of whole numbers as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _reduced(rows: DataFrame, state_of: Callable, merge: Callable[[list], object]):
    """One state from all rows: ``state_of`` makes one per task, ``merge`` joins a few of them.

    States are joined in rounds of tasks; only the last one comes to the driver.
    """

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = state_of(_matrix(batch["x"]) for batch in batches if batch.num_rows)
        if state is not None:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([pickle.dumps(state)], pa.binary())], ["part", "state"]
            )

    def join(states: pa.Table) -> pa.Table:
        ordered = states.sort_by("part")
        merged = merge([pickle.loads(s.as_py()) for s in ordered["state"]])
        part = ordered["part"][0].as_py() // _FAN_IN
        return pa.table({"part": pa.array([part], pa.int64()), "state": pa.array([pickle.dumps(merged)], pa.binary())})

    schema = "part long, state binary"
    states = staged(rows.mapInArrow(first, schema), "whitening")
    while states.count() > 1:
        groups = states.groupBy(F.floor(F.col("part") / _FAN_IN))
        states = staged(groups.applyInArrow(join, schema), "whitening")
    last = states.first()
    return pickle.loads(last.state) if last else None


def _spectrum_of(blocks: Iterable[np.ndarray]):
    """Sums of the rows and their spectrum."""
    sums, found = None, None
    for block in blocks:
        if found is None:
            sums, found = np.zeros(block.shape[1], np.int64), Spectrum.empty(block.shape[1])
        sums += block.sum(axis=0)
        found.add_block((block - OFFSET).astype(np.float64))
    return None if found is None else (sums, found)


def _joined_spectra(states: list):
    sums, found = states[0]
    for more, other in states[1:]:
        sums = sums + more
        found.add(other.count, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
    return sums, found


def _scatter_in(basis: np.ndarray, count: int, sums: np.ndarray) -> Callable:
    """The task's part of the covariance of all rows, in the directions of ``basis``."""

    def scatter(blocks: Iterable[np.ndarray]):
        total = None
        for block in blocks:
            projected = ((count * block - sums) / count) @ basis
            part = projected.T @ projected / count
            total = part if total is None else total + part
        return total

    return scatter


@dataclass(frozen=True)
class Whitening:
    """Components of a table of vectors; ``project`` turns centred vectors into whitened ones."""

    count: int
    sums: np.ndarray
    project: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct ``x`` of ``vectors`` (see :func:`on_grid`); None without any."""
    rows = staged(vectors.select("x").distinct(), "whitening")
    found = _reduced(rows, _spectrum_of, _joined_spectra)
    if found is None:
        return None
    sums, spectrum = found
    count, basis = spectrum.count, spectrum.vectors
    covariance = _reduced(rows, _scatter_in(basis, count, sums), sum)
    values, turn = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], (basis @ turn)[:, ::-1][:, :components]
    varied = values > values[0] * len(sums) * _EPS
    scale = np.sqrt(np.where(varied, values, np.nan))
    project = directions / scale
    whitened = _reduced(rows, _scatter_in(project[:, varied], count, sums), sum)
    error = float(np.abs(whitened - np.eye(len(whitened))).max()) if varied.any() else 0.0
    trace = np.trace(covariance)
    explained = np.where(varied, values / trace, 0.0) if trace > 0 else np.zeros(len(values))
    return Whitening(count, sums, project, explained, error)


def on_grid(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the entries as whole numbers ``floor(64 * entry) + 1,000,000``.

    Vectors that are null, hold null or non-finite entries or have another length than most
    are left out.  Entries must be below 2 ** 40 in size.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    place: Callable[[Column], Column] = lambda c: F.floor(c * GRID) + F.lit(OFFSET).cast("long")
    rows = vectors.where(finite & (F.size(vector) > 0))
    usual = rows.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size(vector_col) == (usual.n if usual else 0))
    return rows.select(F.col(id_col).cast("long").alias("id"), F.transform(vector, place).alias("x"))


def _deviations(centred: np.ndarray) -> list[int | None]:
    """Sums of squares, exactly; None where one does not fit a long."""
    if float(np.abs(centred).max()) ** 2 * centred.shape[1] < 2**62:
        return (centred**2).sum(axis=1).tolist()
    exact = (sum(v * v for v in row) for row in centred.tolist())
    return [total if total < 1 << 63 else None for total in exact]


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per vector and component.

    Columns are ``id``, ``component`` (from 1, the largest variance first), ``n`` (distinct
    vectors fitted on), ``deviation`` (sum of the squares of ``n * x - S``), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened distinct vectors is from the identity).  Repeated vectors count
    once in the fit and are all returned.  Components without variance have null coordinates.
    A table without usable vectors gives no rows.
    """
    schema = (
        "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    placed = on_grid(vectors, id_col, vector_col)
    fitted = fit_whitening(placed, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(fitted.explained)
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = fitted.count * _matrix(batch["x"]) - fitted.sums
            whitened = (centred / fitted.count) @ fitted.project
            each = np.repeat(np.arange(len(centred)), size)
            columns = [
                batch["id"].take(pa.array(each)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(centred))),
                pa.array(np.full(len(each), fitted.count)),
                pa.array(_deviations(centred), pa.int64()).take(pa.array(each)),
                pa.array(whitened.ravel(), pa.float64(), from_pandas=True),
                pa.array(np.tile(fitted.explained, len(centred))),
                pa.array(np.full(len(each), fitted.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in schema.split(", ")])

    return placed.mapInArrow(project, schema)


def run_embedding_whitening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whiten all embeddings to their sixteen strongest components."""
    return whiten(read_table(spark, source_dir, "embeddings")).withColumnRenamed("id", "vec_id")
