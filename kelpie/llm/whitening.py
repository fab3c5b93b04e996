"""Whiten embeddings: project them on their main components, each scaled to variance 1.

Spark sums up the covariance of all vectors, a matrix as large as their
dimensions allow.  Its largest eigenvalues are found by contour integration
(FEAST): solutions of the matrix shifted by points of a circle around an
interval add up to a filter that keeps the eigenvectors of that interval, and
Rayleigh-Ritz takes them from what is left.  How many there must be is known
from the signs in a factorisation of the shifted matrix (its inertia).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpie.llm.near_vectors import of_usual_length
from kelpie.tables import read_table

COMPONENTS = 8
#: Points of the contour's upper half.
POINTS = 8
#: An interval's upper end is at most so many times its lower one.
SPAN = 100
#: Eigenvalues below this share of the largest are rounding errors of a zero.
SMALLEST = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues of a symmetric matrix above ``shift``, from the signs of its pivots.

    A pivot is the largest entry: one of the diagonal, or a pair with one
    eigenvalue on each side where the diagonal is small.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        one = np.abs(rest.diagonal()).argmax()
        row, column = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        if rest[row, column] == 0:
            break
        pair = abs(rest[one, one]) < 0.64 * abs(rest[row, column])
        chosen = [row, column] if pair else [one]
        above += 1 if pair else int(rest[one, one] > 0)
        others = np.setdiff1d(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
        rest = (rest + rest.T) / 2
    return above


def lower_end(matrix: np.ndarray, top: float, count: int) -> float:
    """A number below at least ``count`` eigenvalues, and below no more of them unless they are all but equal."""
    low, high = 0.0, top
    for _ in range(60):
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        if above == count:
            return middle
        low, high = (middle, high) if above > count else (low, middle)
    return low


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their vectors as columns."""
    size, rounding = len(matrix), 1e-14 * len(matrix) * np.abs(matrix).max()
    width = min(size, 2 * count + 8)
    basis = np.random.default_rng(0).normal(size=(size, width))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi / 2 * (nodes + 1)
    centre, radius = (low + high) / 2, (high - low) / 2
    for _ in range(100):
        kept = np.zeros((size, width))
        for angle, weight in zip(angles, weights):
            turn = radius * np.exp(1j * angle)
            kept += weight / 2 * (turn * np.linalg.solve((centre + turn) * np.eye(size) - matrix, basis)).real
        basis, _ = np.linalg.qr(kept)
        values, within = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ within
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        if len(inside) == count and error <= rounding:
            return values[inside], basis[:, inside]
    raise ArithmeticError(f"{len(inside)} of {count} eigenvalues between {low} and {high} found, residual {error}")


def main_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their vectors as columns.

    Fewer where the matrix has fewer above zero.
    """
    top = float(np.abs(matrix).sum(1).max(initial=0)) * (1 + 1e-9)  # no eigenvalue is above the largest row sum
    held = count_above(matrix, SMALLEST * top) if top else 0
    if not held:
        return np.zeros(0), np.zeros((len(matrix), 0))
    count = min(count, held)
    low = SMALLEST * top if count == held else lower_end(matrix, top, count)
    parts, above = [], 0
    while top > low:
        # A contour tells apart only what isn't tiny next to its own width.
        high, top = top, max(low, top / SPAN)
        within = count_above(matrix, top) - above
        if within:
            parts.append(eigenpairs_within(matrix, top, high, within))
            above += within
    values, vectors = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts], 1)
    return values[:count], vectors[:, :count]


Rows = Callable[[pa.RecordBatch], np.ndarray]


def _sums(vectors: DataFrame, rows: Rows, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``measure``, an array of one shape for any rows, added up over all batches of ``vectors``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(rows(batch)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toPandas()["value"].to_numpy()


@dataclass
class Whitening:
    """What ``fit_whitening`` learned from ``n`` vectors of whole numbers with these ``sums``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.vectors / np.sqrt(self.values)


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening:
    """Learn from all rows of ``vectors (vector)``: equally long arrays of whole numbers."""
    vectors = vectors.select("vector")
    n = vectors.count()
    if not n:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    sums = _sums(vectors, _whole, lambda x: x.sum(0), "long")

    def products(x: np.ndarray) -> np.ndarray:
        x = x - sums / n
        return x.T @ x

    covariance = _sums(vectors, _whole, products, "double").reshape(len(sums), -1) / n
    covariance = (covariance + covariance.T) / 2
    return Whitening(n, sums, *main_components(covariance, count), float(covariance.trace()))


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest entry by which the covariance of the whitened ``vectors (vector)`` misses the identity."""
    count = len(fit.values)
    if not count:
        return 0.0
    rows = lambda batch: fit.project(_whole(batch))
    means = _sums(vectors.select("vector"), rows, lambda w: w.sum(0), "double") / fit.n

    def products(w: np.ndarray) -> np.ndarray:
        return (w - means).T @ (w - means)

    found = _sums(vectors.select("vector"), rows, products, "double").reshape(count, count) / fit.n
    return float(np.abs(found - np.eye(count)).max())


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` for each row of ``vectors (vec_id, vector)``.

    ``deviation`` is the squared distance from the mean times ``n`` squared, exactly.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _whole(batch)
            apart = fit.n * x - fit.sums
            if float(np.abs(apart).max()) ** 2 * x.shape[1] >= 2**63:
                apart = apart.astype(object)  # whole numbers of any size; a sum that no long holds stops the job
            whitened = fit.project(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
            arrays = [batch.column("vec_id"), pa.array((apart**2).sum(1), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def usable_vectors(embeddings: DataFrame, steps: int = 1024, offset: int = 100_000) -> DataFrame:
    """``vec_id, vector``: embeddings in whole ``steps`` of 1, raised by ``offset``.

    Rows whose vector is null, empty, or holds null or non-finite entries are
    left out, and so are those of another length than most (of two equally
    frequent lengths, the longer one stays).
    """
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    good = of_usual_length(embeddings.where(~bad))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + offset)
    return good.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def whiten_embeddings(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of ``embeddings (vec_id, embedding)``.

    A row for each usable vector (see ``usable_vectors``) and each of the
    ``count`` main components, numbered from 1; fewer where the vectors vary in
    fewer directions, none if all are equal or the table is empty.  Equal
    components (ties) come in any order, the same for all rows.  ``explained`` is
    the component's share of the whole variance.  Repeated rows count each time.
    """
    vectors = usable_vectors(embeddings)
    fit = fit_whitening(vectors, count)
    shares = F.array(*(F.lit(float(v / fit.trace)) for v in fit.values)).cast("array<double>")
    rows = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(vectors, fit)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight main components."""
    return whiten_embeddings(read_table(spark, data_dir, "embeddings"))
