"""Whitening of embedding vectors by an incremental eigendecomposition.

Every partition keeps the spectrum of its own scatter matrix and adds to it by rank-one updates: the new eigenvalues are
the roots of a secular equation, and values that the update doesn't move are deflated, that is, left out of it.  A block of
vectors is first centred and reduced to the triangular factor of its QR decomposition, which has the same scatter in as many
rows as there are dimensions, so the updates of a block don't grow with its length.  Two spectra are combined by the same
updates, one for each eigenvector and one for the distance between the means, in a tree of groups of ``FAN_IN``.

The result is close, not exact.  A last pass over all vectors projects them on the basis found, sums their covariance there
and solves that small matrix (Rayleigh-Ritz), which gives the eigenvectors to double precision.

What leaves the executors are matrices of dimensions by dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.stored import stored
from ferry.sources.tables import read_table

STEPS_PER_UNIT = 256  # vectors are rounded down to this grid, so that sums are exact
COMPONENTS = 4
FAN_IN = 16
BLOCK_ROWS = 16_384
_NEGLIGIBLE = 1e-9  # what the last pass makes good
_HALVINGS = 50


@dataclass
class Spectrum:
    """Count, exact sums and eigendecomposition of the scatter around the mean of some integer vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray  # in rising order
    vectors: np.ndarray  # one eigenvector a column

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions, np.int64), np.zeros(dimensions), np.eye(dimensions))

    def add(self, vector: np.ndarray) -> None:
        """Add ``vector`` times its transpose to the scatter."""
        z = self.vectors.T @ vector
        length = np.sqrt(z @ z)
        if not length:
            return
        self._deflate_equal_values(z, _NEGLIGIBLE * max(self.values[-1], length ** 2))
        moved = np.flatnonzero(np.abs(z) > _NEGLIGIBLE * length)
        old, z = self.values[moved], z[moved]
        pole, offset = secular_roots(old, z)
        # The z that has exactly these roots keeps the eigenvectors orthogonal.
        gaps = old[:, None] - pole - offset  # old value i minus root j
        between = old[:, None] - old + np.eye(len(old))
        size = np.sqrt(np.abs(np.prod(gaps / between, axis=1)))
        turn = np.copysign(size, z)[:, None] / gaps
        self.vectors[:, moved] = self.vectors[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
        self.values[moved] = pole + offset
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _deflate_equal_values(self, z: np.ndarray, least_gap: float) -> None:
        """Turn eigenvectors of equal values so that ``z`` has a part in one of them only."""
        kept = 0
        for i in range(1, len(z)):
            if self.values[i] - self.values[kept] <= least_gap:
                length = np.hypot(z[kept], z[i])
                if length:
                    c, s = z[i] / length, z[kept] / length
                    self.vectors[:, [kept, i]] = self.vectors[:, [kept, i]] @ np.array([[c, s], [-s, c]])
                    z[kept], z[i] = 0.0, length
            kept = i

    def join(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` vectors, given by their sums and by ``rows`` with the same scatter around their mean."""
        if self.n and n:
            apart = sums / n - self.sums / self.n
            self.add(apart * np.sqrt(self.n * n / (self.n + n)))
        for row in rows:
            self.add(row)
        self.n, self.sums = self.n + n, self.sums + sums


def secular_roots(old: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(old) + z z'``, each as the nearest old value and the distance from it.

    ``old`` rises strictly and ``z`` has no zeros, so each root lies between two old values, the last within ``z'z`` above.
    """
    square = z * z
    width = np.append(np.diff(old), square.sum())
    secular = lambda gaps, offset: 1 + (1 / (gaps - offset[:, None])) @ square
    right = secular(old - old[:, None], width / 2) < 0  # then the root is nearer to the next old value
    right[-1] = False
    pole = np.where(right, np.append(old[1:], old[-1]), old)
    low, high = np.where(right, -width / 2, 0), np.where(right, 0, width / 2)
    high[-1] = width[-1]
    gaps = old - pole[:, None]
    for _ in range(_HALVINGS):
        middle = (low + high) / 2
        below = secular(gaps, middle) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return pole, np.where(right, low, high)  # never the pole itself


_SPECTRUM = "part bigint, n bigint, sums array<bigint>, `values` array<double>, vectors array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _row(part: int, found: Spectrum) -> tuple:
    return part, found.n, found.sums.tolist(), found.values.tolist(), found.vectors.ravel().tolist()


def corpus_spectrum(vectors: DataFrame, dimensions: int) -> Spectrum:
    """The spectrum of all rows of ``vectors``, a table with one column of integer vectors."""
    names = ["part", "n", "sums", "values", "vectors"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part = Spectrum.empty(dimensions), 0
        for batch in batches:
            part = batch.column(0)[0].as_py() if len(batch) else part
            for at in range(0, len(batch), BLOCK_ROWS):
                block = _matrix(batch.column(1).slice(at, BLOCK_ROWS))
                sums = block.sum(0)
                found.join(len(block), sums, np.linalg.qr(block - sums / len(block), mode="r"))
        if found.n:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in _row(part, found)], names=names)

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        found = Spectrum.empty(dimensions)
        for row in rows.sort_values("part").itertuples():
            basis = np.reshape(row.vectors, (dimensions, dimensions))
            found.join(row.n, np.asarray(row.sums), (basis * np.sqrt(np.maximum(row.values, 0))).T)
        return pd.DataFrame([_row(int(rows["part"].min()) // FAN_IN, found)], columns=names)

    parts = stored(vectors.select(F.spark_partition_id().cast("bigint"), *vectors.columns)
                   .mapInArrow(summarise, _SPECTRUM), "spectra")
    last = parts.agg(F.max("part")).first()[0] or 0
    while last:
        parts = parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(combine, _SPECTRUM)
        last //= FAN_IN
    row = parts.first()
    return Spectrum(row["n"], np.array(row["sums"], np.int64), np.array(row["values"]),
                    np.reshape(row["vectors"], (dimensions, dimensions))) if row else Spectrum.empty(dimensions)


def projected_covariance(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of all rows of ``vectors`` after centring and projection on the columns of ``basis``."""
    mean, size = sums / n, basis.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                own = (_matrix(batch.column(0).slice(at, BLOCK_ROWS)) - mean) @ basis
                total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())],
                                         names=["place", "value"])

    places = vectors.mapInArrow(multiply, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    for place, value in places.collect():  # as many as the matrix has entries
        total[place] = value
    return total.reshape(size, size) / n


@dataclass
class Whitening:
    """A fitted transform: leading eigenvectors of the covariance, and how well the whitened vectors come out."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one a column, by falling variance
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``vectors``, a stored table with one column of integer vectors; None if it is empty.

    Directions in which the vectors don't differ have no whitened values, so there may be fewer than ``components``.
    """
    first = vectors.first()
    if first is None:
        return None
    found = corpus_spectrum(vectors, len(first[0]))
    basis = np.linalg.qr(found.vectors)[0]
    inner = projected_covariance(vectors, found.n, found.sums, basis)
    values, turn = np.linalg.eigh(inner)
    leading = np.argsort(-values)[:components]
    leading = leading[values[leading] > 1e-12 * max(np.trace(inner), 0)]
    axes, variances = basis @ turn[:, leading], values[leading]
    white = projected_covariance(vectors, found.n, found.sums, axes / np.sqrt(variances)) if len(leading) else np.zeros((0, 0))
    error = np.abs(white - np.eye(len(leading))).max(initial=0.0)
    return Whitening(found.n, found.sums, axes, variances, variances / np.trace(inner), float(error))


def integer_vectors(vector: str) -> Callable[[DataFrame], DataFrame]:
    """Keep rows whose vector is whole (no null, not empty, all entries finite) and add it rounded down to the grid, as ``x``."""
    wide = F.transform(vector, lambda c: c.cast("double"))
    whole = F.forall(wide, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    grid = F.transform(wide, lambda c: F.floor(STEPS_PER_UNIT * c))
    return lambda rows: rows.where(whole).withColumn("x", grid)


def whiten(rows: DataFrame, fit: Whitening) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for ``rows`` of (id, integer vector).

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared; null beyond 64 bits.
    """
    mean, size = fit.sums / fit.n, len(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = _matrix(part.column(1))
                apart = fit.n * x - fit.sums
                too_large = (apart.astype(float) ** 2).sum(1) > 2.0 ** 62.9
                white = (x - mean) @ fit.components / np.sqrt(fit.variances)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.repeat(np.arange(len(part)), size))),
                     pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(part))),
                     pa.array(np.full(len(part) * size, fit.n)),
                     pa.array(np.repeat((apart * apart).sum(1), size), mask=np.repeat(too_large, size)),
                     pa.array(white.ravel()), pa.array(np.tile(fit.explained, len(part))),
                     pa.array(np.full(len(part) * size, fit.identity_error))],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, "id bigint, component int, n bigint, deviation bigint, whitened double, "
                                    "explained double, identity_error double")


def whiten_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   components: int = COMPONENTS) -> DataFrame:
    """Whitened leading components of every whole vector, fitted on the distinct ones.

    Rows whose vector is null, empty or holds a null or non-finite entry are left out; repeated rows give repeated results
    and count once in the fit.  Vectors must have one length.  An empty table gives no rows; other columns are not read.
    """
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.transform(integer_vectors("vector")).select("id", "x")
    fit = fit_whitening(stored(rows.select("x").distinct(), "distinct-vectors"), components)
    if fit is None:
        fit = Whitening(1, np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0), np.zeros(0), 0.0)
    return whiten(rows, fit).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The four leading whitened components of each embedding."""
    return whiten_vectors(read_table(spark, tables, "embeddings"))
