"""Whitening of embeddings: centred, turned onto their principal components, each with variance 1.

Components are counted on a grid (``floor(64 * c)`` plus an offset), so equal vectors are equal to
the last bit, and each distinct vector counts once in the fit. The covariance is gathered in one pass
over centred vectors. A pivoted Cholesky factor of it is then turned by one-sided Jacobi rotations
until its columns are orthogonal: their squared lengths are the eigenvalues, their directions the
components. This keeps small eigenvalues exact to many digits where dimensions differ much in scale.

Only sums over dimensions and pairs of dimensions reach Spark's driver, never vectors. Vectors take no
part if they are null, hold null or non-finite entries, or entries too large for the grid, or have
another length than most. Repeated rows are each returned. Directions without variance are left out,
so there may be fewer components than asked for; an empty table, or one with a single distinct
vector, has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.storage import written

#: Steps of the grid for one unit, and the offset that it begins with.
GRID, OFFSET = 64, 1_000_000
#: Entries from here on have no place on the grid.
TOO_LARGE = 2.0**56


@dataclass(frozen=True)
class Whitening:
    """Centre and components of a fit list of ``n`` vectors with sums ``sums``."""

    n: int
    sums: list[int]
    components: np.ndarray  # one row per component, by falling variance
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Differences from the mean; large common parts cancel before anything is rounded."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], dtype=np.int64).T
        return (x - whole) - rest / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of ``(n * x - sum)²`` for each vector; None where a long can't hold it."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], dtype=np.int64).T
        x = x - whole
        if (float(np.abs(x).max(initial=0)) + 1) ** 2 * self.n**2 * x.shape[1] > 2.0**62:
            x, rest = x.astype(object), rest.astype(object)
        exact = ((self.n * x - rest) ** 2).sum(axis=1)
        return [value if value < 2**63 else None for value in exact.tolist()]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with ``L @ L.T`` equal to a positive semidefinite matrix. Its columns follow the
    pivots, so it is triangular up to the order of rows, and as many as the matrix has rank."""
    size = len(matrix)
    factor = np.zeros((size, size))
    left = matrix.diagonal().copy()
    noise = 16 * size * np.finfo(float).eps * left
    for k in range(size):
        open_ = left > noise
        if not open_.any():
            return factor[:, :k]
        pivot = int(np.where(open_, left, -1).argmax())
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        column[noise == np.inf] = 0  # earlier pivots
        factor[:, k] = column / np.sqrt(column[pivot])
        left -= factor[:, k] ** 2
        noise[pivot] = np.inf
    return factor


def _pairings(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``size`` columns once, in rounds of pairs that share no column."""
    ring = np.arange(size + size % 2)
    for _ in range(len(ring) - 1):
        a, b = ring[:len(ring) // 2], ring[::-1][:len(ring) // 2]
        real = (a < size) & (b < size)
        yield a[real], b[real]
        ring[1:] = np.roll(ring[1:], 1)


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """The columns of ``factor`` turned in their plane, two at a time, until all are orthogonal."""
    columns = factor.T.copy()
    for _ in range(most_sweeps):
        turned = False
        for p, q in _pairings(len(columns)):
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            open_ = np.abs(ab) > 4 * np.finfo(float).eps * np.sqrt(aa) * np.sqrt(bb)
            if not open_.any():
                continue
            turned = True
            half = np.where(open_, (bb - aa) / np.where(open_, 2 * ab, 1), 0)
            tangent = np.where(open_, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            columns[p], columns[q] = cosine * a - sine * b, sine * a + cosine * b
        if not turned:
            break
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero in falling order, and their unit eigenvectors as rows."""
    columns = orthogonal_columns(pivoted_cholesky(covariance)).T
    lengths = np.linalg.norm(columns, axis=1)
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, columns[order] / lengths[order, None]


def on_grid(vectors: DataFrame) -> DataFrame:
    """Id and grid vector ``x`` of the vectors that take part."""
    fits = lambda c: c.isNotNull() & (F.abs(c) < TOO_LARGE)  # not so for NaN, which Spark holds to be largest
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")) \
        .where(F.col("vector").isNotNull() & F.forall("vector", fits))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0)) \
        .select("vec_id", F.transform("vector", lambda c: F.floor(c * GRID) + OFFSET).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of each dimension."""
    def work(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                totals = zip((x >> 32).sum(0).tolist(), (x & 0xFFFFFFFF).sum(0).tolist())
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(x.shape[1]), pa.int32()), pa.array([len(x)] * x.shape[1], pa.int64()),
                    pa.array([Decimal((high << 32) + low) for high, low in totals], pa.decimal128(38, 0))], names=["dimension", "n", "total"])

    rows = fit.mapInArrow(work, "dimension int, n long, total decimal(38,0)") \
        .groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    return (rows[0]["n"] if rows else 0), [int(r["total"]) for r in rows]


def _scatter(fit: DataFrame, seen, size: int) -> np.ndarray:
    """Sum over all vectors of the products of each pair of entries of ``seen(x)``."""
    def work(batches: Iterable[pa.RecordBatch]):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                y = seen(_matrix(batch.column(0)))
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
                                         names=["row", "products"])

    rows = fit.mapInArrow(work, "row int, products array<double>").select("row", F.posexplode("products")) \
        .groupBy("row", "pos").agg(F.sum("col").alias("total")).collect()
    result = np.zeros((size, size))
    for r in rows:
        result[r["row"], r["pos"]] = r["total"]
    return result


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Fit up to ``components`` components on the column ``x`` of distinct grid vectors."""
    n, sums = _sums(fit)
    if not sums:
        return None
    centre = Whitening(n, sums, np.empty((0, len(sums))), np.empty(0), 0.0)
    covariance = _scatter(fit, centre.centred, len(sums)) / n
    variances, directions = principal_components(covariance)
    return Whitening(n, sums, directions[:components], variances[:components], float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every usable row of ``vectors`` (vec_id, embedding) in whitened form: vec_id, whitened (one
    value per component), explained (each component's share of the variance), n (distinct vectors
    in the fit), deviation (exact squared distance from the mean on the grid, times n²; null where
    a long can't hold it), and identity_error (how far the covariance of the whitened fit list is
    from the identity at most)."""
    schema = "vec_id long, whitened array<double>, explained array<double>, n long, deviation long, identity_error double"
    rows = on_grid(vectors)
    fit = written(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    size = len(model.variances)
    error = float(np.abs(_scatter(fit, model.whitened, size) / model.n - np.eye(size)).max())
    explained = (model.variances / model.total_variance).tolist()

    def work(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.whitened(x).tolist(), pa.list_(pa.float64())), pa.array(model.deviations(x), pa.int64())],
                    names=["vec_id", "whitened", "deviation"])

    constants = {"explained": F.array(*map(F.lit, explained)), "n": F.lit(model.n).cast("long"), "identity_error": F.lit(error)}
    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(work, "vec_id long, whitened array<double>, deviation long") \
        .withColumns(constants).select("vec_id", "whitened", "explained", "n", "deviation", "identity_error")
