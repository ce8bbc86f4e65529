"""Whiten vectors: project them on the principal axes, each scaled to unit variance.

Every partition keeps the eigenvalues and eigenvectors of the vectors it has seen. A new
vector changes their scatter matrix by one centred rank-one term, so the eigenvalues move
to the roots of a secular equation. Vectors that arrive together are first reduced to as many
as there are dimensions, with the same scatter. The spectra of partitions are merged the same way, one eigenvector at a time, in groups over several steps. As rounding errors add
up on the way, a last pass over all vectors computes their scatter in the basis found
(Rayleigh-Ritz), which is all but diagonal, and turns the basis by its eigenvectors.

Vectors are arrays of numbers. Null ones and those with null or non-finite entries are
left out, as are rows without an id and vectors of another length than the commonest (the
greatest of equally common ones). Repeated rows count and are returned as often as they occur. Axes along
which the vectors do not differ can't be scaled and are left out; equal eigenvalues leave
the choice of their axes open.

The driver and each task hold a few square matrices with a row per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.documents import ship_package
from shopstream.session import new_work_dir, remove_own_folder
from shopstream.sources.stores import save_table

COMPONENTS = 8
# Spectra merged in one task.
_MERGED = 16
# An axis with less than this share of the greatest eigenvalue is rounding error.
_FLAT = 1e-12
_EPS = np.finfo(np.float64).eps
# Steps of a root search; halving its bracket alone would take about as many.
_STEPS = 60

_SPECTRUM = "n bigint, mean array<double>, sums array<{kind}>, scatter array<double>, basis array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x))``, one behind each pole.

    ``poles`` rise and ``weights`` are positive. Each root is given as the index of its
    nearest pole and its distance from it, since the difference from a close
    pole needs full precision. Steps fit a pole on either side and stay within brackets.
    """
    n = len(poles)
    index = np.arange(n)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + ends) / 2
    at_middle = 1 + (weights / (poles - middle[:, None])).sum(axis=1)
    nearest = np.where((at_middle < 0) & (index < n - 1), index + 1, index)
    gaps = poles - poles[nearest][:, None]
    left, right = poles - poles[nearest], ends - poles[nearest]
    root = middle - poles[nearest]
    low, high = np.where(at_middle < 0, root, left), np.where(at_middle < 0, right, root)
    root = (low + high) / 2
    for _ in range(_STEPS):
        apart = gaps - root[:, None]
        terms = weights / apart
        value = 1 + terms.sum(axis=1)
        if (np.abs(value) <= n * _EPS * (1 + np.abs(terms).sum(axis=1))).all():
            break
        slopes = terms / apart
        slope = slopes.sum(axis=1)
        # The nearest pole keeps its own weight, the one across stands for all others.
        own = slopes[index, nearest]
        slope_left = np.where(nearest == index, own, slope - own)
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        to_left, to_right = left - root, right - root
        a = (to_left + to_right) * value - to_left * to_right * slope
        b = to_left * to_right * value
        c = value - to_left * slope_left - to_right * (slope - slope_left)
        wide = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = root + np.where(a <= 0, (a - wide) / (2 * c), 2 * b / (a + wide))
        inside = ((new > low) & (new < high)) | (new == root)
        new = np.where(inside, new, (low + high) / 2)
        settled = np.abs(new - root) <= 2 * _EPS * np.abs(new)
        root = new
        if settled.all():
            break
    return nearest, root


def add_rank_one(values: np.ndarray, basis: np.ndarray,
                 vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after adding ``vector`` times itself."""
    parts = vector @ basis
    size = parts @ parts
    if size == 0:
        return values, basis
    tolerance = 8 * _EPS * max(abs(values[-1]), size)
    # Deflation: of equal eigenvalues, one axis can take the whole of the vector's part.
    close = np.diff(values) <= tolerance
    if close.any():
        basis = basis.copy()
        for i in np.flatnonzero(close):
            length = np.hypot(parts[i], parts[i + 1])
            if length:
                cos, sin = parts[i + 1] / length, parts[i] / length
                first, second = basis[:, i].copy(), basis[:, i + 1].copy()
                basis[:, i], basis[:, i + 1] = cos * first - sin * second, sin * first + cos * second
                parts[i], parts[i + 1] = 0.0, length
    # ... and an axis at right angles to the vector stays as it is.
    live = np.flatnonzero(parts * parts > tolerance * _EPS)
    live = live[np.abs(parts[live]) * np.sqrt(size) > tolerance]
    if not len(live):
        return values, basis
    poles = values[live]
    nearest, root = secular_roots(poles, parts[live] ** 2)
    # Row j, column i: root i less pole j.
    apart = (poles[nearest] + 0.0 - poles[:, None]) + root
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs(np.prod(apart / between, axis=1))) * np.sign(parts[live])
    turned = exact[:, None] / apart
    turned /= np.sqrt((turned * turned).sum(axis=0))
    values, basis = values.copy(), basis.copy()
    values[live] = poles[nearest] + root
    basis[:, live] = basis[:, live] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """How many vectors were seen, their mean and exact sums, and the eigenvalues and
    eigenvectors (columns) of their centred scatter matrix."""

    n: int
    mean: np.ndarray
    sums: np.ndarray
    scatter: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, width: int, dtype) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width, dtype), np.zeros(width), np.eye(width))

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector."""
        self._shift(vector.astype(np.float64), 1)
        self.sums = self.sums + vector

    def add_all(self, vectors: np.ndarray) -> None:
        """Take in many vectors: the rows of their triangular factor have the same scatter."""
        block = Spectrum.empty(vectors.shape[1], vectors.dtype)
        block.n, block.sums, block.mean = len(vectors), vectors.sum(axis=0), vectors.mean(axis=0)
        for row in np.linalg.qr(vectors - block.mean, mode="r"):
            self.scatter, self.basis = add_rank_one(self.scatter, self.basis, row)
        self.merge(block)

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        if other.n:
            self._shift(other.mean, other.n)
        for value, axis in zip(other.scatter, other.basis.T, strict=True):
            if value > 0:
                self.scatter, self.basis = add_rank_one(self.scatter, self.basis,
                                                        np.sqrt(value) * axis)
        self.sums = self.sums + other.sums

    def _shift(self, mean: np.ndarray, n: int) -> None:
        off = mean - self.mean
        total = self.n + n
        if self.n:
            self.scatter, self.basis = add_rank_one(
                self.scatter, self.basis, off * np.sqrt(self.n * n / total))
        self.mean = self.mean + off * (n / total)
        self.n = total

    def row(self) -> pa.RecordBatch:
        parts = [self.mean, self.sums, self.scatter, self.basis.ravel()]
        return pa.RecordBatch.from_arrays(
            [pa.array([self.n]), *(pa.array([part]) for part in parts)],
            ["n", "mean", "sums", "scatter", "basis"])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _spectrum(width: int, dtype) -> Callable:
    """The spectrum of a partition's vectors."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(width, dtype)
        for batch in batches:
            if batch.num_rows:
                found.add_all(_matrix(batch.column("vector"), width))
        if found.n:
            yield found.row()
    return fit


def _read(rows: Iterable[pa.RecordBatch]) -> Iterator[Spectrum]:
    for batch in rows:
        for n, *parts in zip(*(batch.column(name) for name in
                               ("n", "mean", "sums", "scatter", "basis")), strict=True):
            mean, sums, scatter, basis = (part.values.to_numpy() for part in parts)
            yield Spectrum(n.as_py(), mean, sums, scatter, basis.reshape(len(mean), -1))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for spectrum in _read(batches):
        if total is None:
            total = Spectrum.empty(len(spectrum.mean), spectrum.sums.dtype)
        total.merge(spectrum)
    if total is not None:
        yield total.row()


def _merge_all(spectra: DataFrame, folder: str) -> Spectrum | None:
    """Merge a table of spectra in groups until one is left."""
    step = 0
    while (left := spectra.count()) > 1:
        step += 1
        groups = -(-left // _MERGED)
        spectra = save_table(spectra.repartition(groups).mapInArrow(_merged, spectra.schema),
                             f"{folder}/merged_{step}")
    return next(_read(spectra.toArrow().to_batches()), None)


@dataclass(frozen=True)
class Axes:
    """The fitted whitening: ``basis`` holds unit eigenvectors as columns, by falling
    eigenvalue ``values`` of the covariance matrix, whose trace is ``trace``."""

    n: int
    sums: np.ndarray
    basis: np.ndarray
    values: np.ndarray
    trace: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Differences from the mean, exact up to the last division for whole numbers."""
        return (self.n * vectors - self.sums) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.basis / np.sqrt(self.values))


def _outer_sums(project: Callable[[np.ndarray], np.ndarray], width: int) -> Callable:
    """Each partition's sum of the projected vectors' outer products, a row per line."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            points = project(_matrix(batch.column("vector"), width))
            product = points.T @ points
            total = product if total is None else total + product
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()),
                                              pa.array(total.ravel())], ["i", "j", "value"])
    return work


def covariance(vectors: DataFrame, project: Callable[[np.ndarray], np.ndarray], width: int,
               n: int) -> np.ndarray:
    """The covariance matrix of the centred vectors that ``project`` returns."""
    sums = (vectors.mapInArrow(_outer_sums(project, width), "i bigint, j bigint, value double")
            .groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow())
    i, j, value = (column.to_numpy() for column in sums.columns)
    out = np.zeros((i.max() + 1, i.max() + 1))
    out[i, j] = value / n
    return out


def usable(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id, vector``: rows with an id and a vector of finite numbers."""
    ship_package(rows.sparkSession.sparkContext.applicationId)
    kind = rows.schema[vector].dataType.elementType.simpleString()
    whole = kind in ("tinyint", "smallint", "int", "bigint")
    rows = rows.select(F.col(vec_id).alias("vec_id"),
                       F.col(vector).cast(f"array<{'bigint' if whole else 'double'}>").alias("vector"))
    finite = F.forall("vector", lambda c: F.coalesce(
        ~F.isnan(c.cast("double")) & (F.abs(c) < float("inf")), F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & finite & (F.size("vector") > 0))


def fit(vectors: DataFrame, width: int, components: int) -> Axes | None:
    """The principal axes of ``usable`` vectors of one length; null without any."""
    spark = vectors.sparkSession
    whole = vectors.schema["vector"].dataType.elementType.simpleString() == "bigint"
    folder = new_work_dir(spark, "spectra")
    spectra = save_table(vectors.mapInArrow(
        _spectrum(width, np.int64 if whole else np.float64),
        _SPECTRUM.format(kind="bigint" if whole else "double")), f"{folder}/parts")
    found = _merge_all(spectra, folder)
    remove_own_folder(spark, folder)
    if found is None:
        return None
    rough = Axes(found.n, found.sums, found.basis[:, ::-1], np.ones(width), 1.0)
    exact = covariance(vectors, rough.whitened, width, found.n)
    values, turned = np.linalg.eigh((exact + exact.T) / 2)
    values, basis = values[::-1], rough.basis @ turned[:, ::-1]
    taken = min(components, int((values > _FLAT * max(values[0], 0)).sum()))
    return Axes(found.n, found.sums, basis[:, :taken], values[:taken], float(np.trace(exact)))


def _components(axes: Axes, width: int) -> Callable:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(axes.values)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            rows = np.repeat(np.arange(len(vectors)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(vectors))),
                 _deviations(axes, vectors).take(pa.array(rows)),
                 pa.array(axes.whitened(vectors).ravel()),
                 pa.array(np.tile(axes.values / axes.trace, len(vectors)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])
    return work


def _deviations(axes: Axes, vectors: np.ndarray) -> pa.Array:
    """The squared distance from the mean times n squared: exact for whole numbers, null
    where it exceeds a 64-bit one."""
    off = axes.n * vectors - axes.sums
    total = (off * off).sum(axis=1)
    rough = (off.astype(np.float64) ** 2).sum(axis=1)
    return pa.array(total, mask=(rough > 2.0 ** 63) if total.dtype == np.int64 else None)


def whiten(rows: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """One row per vector and component: ``whitened``, the share of variance ``explained``,
    ``deviation`` (n squared times the squared distance from the mean), the number ``n`` of
    vectors, and ``identity_error``, the greatest difference between the covariance of all
    whitened vectors, measured in a pass of its own, and the identity matrix."""
    vectors = usable(rows, vec_id, vector)
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    common = (vectors.groupBy(F.size("vector").alias("width")).count()
              .orderBy(F.desc("count"), F.desc("width")).first())
    width = common["width"] if common else 0
    vectors = vectors.where(F.size("vector") == width)
    axes = fit(vectors, width, components) if common else None
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, "
              f"deviation {kind}, whitened double, explained double")
    if axes is None or not len(axes.values):
        return rows.sparkSession.createDataFrame([], schema).select(
            "vec_id", "component", F.lit(0).cast("bigint").alias("n"), "deviation", "whitened",
            "explained", F.lit(0.0).alias("identity_error"))
    white = covariance(vectors, axes.whitened, width, axes.n)
    error = float(np.abs(white - np.eye(len(white))).max())
    return vectors.mapInArrow(_components(axes, width), schema).select(
        "vec_id", "component", F.lit(axes.n).cast("bigint").alias("n"), "deviation", "whitened",
        "explained", F.lit(error).alias("identity_error"))
