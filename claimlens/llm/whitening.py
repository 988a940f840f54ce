"""Whitening of embeddings with an incremental eigendecomposition.

Each task keeps the count, mean, eigenvectors and eigenvalues of the scatter of the vectors
it has seen.  A new vector changes the scatter by one centred outer product, and the roots of
a secular equation are the new eigenvalues.  The tasks' spectra then merge, a few at a time,
by one such update per eigenvector.  A last pass over all vectors measures the covariance
in the basis found and rotates it to the exact eigenvectors (Rayleigh-Ritz).

What tasks exchange depends on the number of dimensions only, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.plans.workspace import WorkTables

EPS = np.finfo(float).eps
# So many tasks' spectra are merged by one task.
MERGED = 8


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of diag(d) + z z' for ascending, distinct d and z without zeros, and
    the differences d[j] - eigenvalue[i] as a matrix (j, i), exact even next to a pole.

    Between two poles the equation 1 + sum(z**2 / (d - x)) = 0 has one root.  It is counted
    from the nearer pole; each step solves the equation with a simple function in place of
    the poles on either side, and halves the bracket where that would leave it."""
    n, square = len(d), z * z
    upper = np.append(d[1:], d[-1] + square.sum())
    half = (upper - d) / 2
    middle = 1 + (square[:, None] / (d[:, None] - (d + half))).sum(0)
    right = middle < 0  # the root lies in the upper half
    right[-1] = False
    origin = np.where(right, upper, d)
    gap = d[:, None] - origin
    low, high = np.where(right, -half, 0.0), np.where(right, 0.0, half)
    high[-1] = 2 * half[-1]
    x = (low + high) / 2
    below = np.tri(n).T
    at = np.arange(n)
    after = np.minimum(at + 1, n - 1)
    for _ in range(60):
        part = 1 / (gap - x)
        left = part * below
        total, left_total = square @ part, square @ left
        slope, left_slope = square @ (part * part), square @ (left * left)
        value = 1 + total
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        found = np.abs(value) <= EPS * (8 + 8 * (total - 2 * left_total) + np.abs(x) * slope)
        if found.all():
            break
        one, two = gap[at, at] - x, gap[after, at] - x
        c = value - one * left_slope - two * (slope - left_slope)
        a = (one + two) * value - one * two * slope
        b = one * two * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = one[-1] * value[-1] / (value[-1] - one[-1] * left_slope[-1])  # one pole only
        new = x + step
        x = np.where(found, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return origin + x, gap - x


def rank_one(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues, ascending, and eigenvectors of V diag(values) V' + change change'.

    Deflation first: an eigenvector that ``change`` doesn't reach stays as it is, and of
    (nearly) equal eigenvalues all but one are turned out of its way."""
    z = change @ vectors
    scale = max(values[-1], z @ z)
    if not scale > 0:
        return values, vectors
    small = 8 * EPS * scale
    vectors = vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= small):
        size = np.hypot(z[i], z[i + 1])
        if size > 0:
            c, s = z[i + 1] / size, z[i] / size
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, size
    moved = np.flatnonzero(np.abs(z) * np.sqrt(scale) > small)
    if not len(moved):
        return values, vectors
    d = values[moved]
    roots, away = secular_roots(d, z[moved])
    # The change that has exactly these roots gives eigenvectors at right angles.
    ratio = away / np.where(np.eye(len(d), dtype=bool), 1.0, d[:, None] - d)
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1)))
    turn = exact[:, None] * np.sign(z[moved])[:, None] / away
    turn /= np.sqrt((turn * turn).sum(0))
    values = values.copy()
    values[moved] = roots
    vectors[:, moved] = vectors[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, mean and eigendecomposed scatter of some vectors."""

    def __init__(self, n: float, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0.0, np.zeros(dims), np.zeros(dims), np.eye(dims))

    def add(self, n: float, mean: np.ndarray) -> None:
        """Take in ``n`` vectors that all equal ``mean``."""
        apart = mean - self.mean
        if self.n:
            self.values, self.vectors = rank_one(self.values, self.vectors, apart * np.sqrt(self.n * n / (self.n + n)))
        self.n += n
        self.mean = self.mean + apart * (n / self.n)

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        self.add(other.n, other.mean)
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.values, self.vectors = rank_one(self.values, self.vectors, np.sqrt(value) * vector)

    def packed(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()]).tobytes()

    @classmethod
    def unpacked(cls, data: bytes, dims: int) -> Spectrum:
        flat = np.frombuffer(data)
        return cls(flat[0], flat[1 : dims + 1], flat[dims + 1 : 2 * dims + 1], flat[2 * dims + 1 :].reshape(dims, dims))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def spectrum(vectors: DataFrame, dims: int, work: WorkTables) -> Spectrum | None:
    """The spectrum of the column ``x`` of all rows; none without rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = Spectrum.empty(dims)
        for batch in batches:
            # Equal vectors count as one, as many times over.
            for x, n in zip(*np.unique(_matrix(batch.column(0), dims), axis=0, return_counts=True), strict=True):
                mine.add(float(n), x.astype(float))
        if mine.n:
            yield pa.RecordBatch.from_arrays([pa.array([mine.packed()], pa.binary())], names=["part"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Spectrum.unpacked(p, dims) for p in sorted(parts["part"]))
        for other in others:
            first.merge(other)
        return pd.DataFrame({"part": [first.packed()]})

    parts = work.keep(vectors.select("x").mapInArrow(scan, "part binary"), "spectra")
    while (left := parts.count()) > 1:
        group = F.pmod(F.xxhash64("part"), F.lit(-(-left // MERGED)))
        parts = work.keep(parts.groupBy(group).applyInPandas(merge, "part binary"), "spectra")
    found = parts.first()
    return found and Spectrum.unpacked(bytes(found["part"]), dims)


def covariance(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of the column ``x`` after centring and projection on ``basis``."""
    dims, size = basis.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = ((n * _matrix(batch.column(0), dims) - sums) / n) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "total"])

    cells = vectors.select("x").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    out = np.zeros(size * size)
    for row in cells.collect():  # as many as the basis has pairs
        out[row["cell"]] = row["total"]
    return out.reshape(size, size) / n


def whiten(vectors: DataFrame, work: WorkTables, components: int = 8) -> DataFrame:
    """One row per vector and component: (vec_id, component, n, deviation, whitened,
    explained, identity_error).

    ``vectors`` has vec_id and x, an array of whole numbers.  Rows whose x is null or empty,
    holds a null or isn't as long as most are left out.  Components are unit eigenvectors of
    the covariance, numbered from 1 by falling eigenvalue; ``whitened`` is the centred vector
    along one, divided by the square root of its eigenvalue, and ``explained`` that eigenvalue's share.  Only components
    along which the vectors differ are returned, so fewer than two different vectors give no
    rows.  ``deviation`` is the exact sum of squares of n * x - sum(x).
    ``identity_error`` tells how far the covariance of the result is from the identity.  Repeated rows and null ids are kept.
    """
    filled = vectors.where("size(x) > 0 and not exists(x, e -> e is null)").select("vec_id", "x")
    lengths = filled.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = lengths["dims"] if lengths else 1
    filled = work.keep(filled.where(F.size("x") == dims), "vectors")
    entries = filled.select(F.posexplode("x").alias("at", "e")).groupBy("at").agg(F.sum(F.col("e").cast("decimal(38,0)")).alias("total"))
    exact = [int(r["total"]) for r in entries.orderBy("at").collect()]  # one per dimension
    found = spectrum(filled, dims, work)
    if found is None:
        made = {"component": "int", "n": "long", "deviation": "decimal(38,0)", "whitened": "double", "explained": "double", "identity_error": "double"}
        return filled.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in made.items()])
    n, sums = int(found.n), np.array(exact, np.int64)

    measured = covariance(filled, n, sums, found.vectors)
    values, turn = np.linalg.eigh((measured + measured.T) / 2)
    order = np.argsort(-values)[:components]
    order = order[values[order] > 100 * EPS * dims * max(values.max(), 0)]
    basis = (found.vectors @ turn)[:, order] / np.sqrt(values[order])
    explained = (values[order] / values.sum()).tolist()
    error = float(np.abs(covariance(filled, n, sums, basis) - np.eye(len(order))).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = ((n * _matrix(batch.column("x"), dims) - sums) / n) @ basis
            offsets = pa.array(np.arange(len(y) + 1, dtype=np.int32) * len(order))
            columns = [batch.column("vec_id"), batch.column("deviation"), pa.ListArray.from_arrays(offsets, pa.array(y.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "y"])

    rows = filled.withColumn("deviation", _deviation(n, exact))
    projected = rows.mapInArrow(project, f"vec_id {dict(rows.dtypes)['vec_id']}, deviation decimal(38,0), y array<double>")
    return projected.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", F.posexplode("y").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, explained)), F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _deviation(n: int, sums: list[int]) -> Column:
    """The exact squared length of n * x - sums."""
    whole = lambda c: c.cast("decimal(19,0)")
    apart = F.zip_with("x", F.array(*[F.lit(str(s)).cast("decimal(38,0)") for s in sums]), lambda x, s: (whole(x) * F.lit(str(n)).cast("decimal(18,0)") - s).cast("decimal(19,0)"))
    return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, a: (total + a * a).cast("decimal(38,0)"))
