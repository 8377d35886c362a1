"""Whitening of embeddings: principal components of quantised vectors, found by a Jacobi-Davidson method.

The covariance matrix is never built. The method only needs its products with a few
directions, and each such product is one pass over the vectors in Spark, which centres
them before multiplying and sums the tasks' shares. The driver holds a few directions,
never vectors. It searches the components in a growing subspace (Rayleigh-Ritz), widens
that space by solving projected correction equations with some steps of MINRES,
for all components at once, and locks a component when its residual is down to rounding errors.

Entries become whole numbers first, so that counts, sums and the trace are exact however
the vectors are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.common import written
from scanfold.sources.tables import table

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
# Entries beyond this make no whole number that doubles hold exactly.
LARGEST = 2.0 ** 40
INNER_STEPS = 6
WHITENED = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
BLOCK_ROWS = 4096


def quantised(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries of ``column`` as whole numbers, of the usable rows.

    A row is dropped if its vector is null or empty, holds a null, non-finite or huge entry (2^40
    or more), or differs in length from most of the others.
    """
    usable = F.coalesce(F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))), F.lit(False))
    rows = vectors.where(usable & (F.size(column) > 0)).select("vec_id", F.col(column).alias("x"))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    whole = F.transform("x", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    return rows.where(F.size("x") == (sizes["size"] if sizes else 0)).select("vec_id", whole.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of vectors as blocks of bytes, in the smallest type that holds their distance from ``SHIFT``."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            x = _matrix(batch.column(0).slice(at, BLOCK_ROWS)) - SHIFT
            kind = np.result_type(np.min_scalar_type(int(min(x.min(), -1))), np.min_scalar_type(int(min(x.min(), -1 - x.max()))))
            yield pa.RecordBatch.from_arrays([pa.array([kind.str]), pa.array([len(x)]), pa.array([x.astype(kind).tobytes()], pa.binary())], ["kind", "rows", "block"])


def _shares(batches: Iterator[pa.RecordBatch], share: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The sum of ``share`` over a task's blocks, a row for each cell."""
    total = None
    for batch in batches:
        for kind, rows, block in zip(*(c.to_pylist() for c in batch.columns)):
            part = share(np.frombuffer(block, kind).reshape(rows, -1))
            total = part if total is None else total + part
    if total is not None:
        cells = total.ravel()
        values = pa.array([Decimal(v) for v in cells], pa.decimal128(38, 0)) if cells.dtype == object else pa.array(cells)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells.size)), values], ["cell", "value"])


@dataclass
class Vectors:
    """Distinct vectors, less ``SHIFT``, in written blocks, with their count and exact sums."""

    blocks: DataFrame
    count: int
    sums: list[int]

    @classmethod
    def of(cls, rows: DataFrame) -> Vectors:
        blocks = written(rows.select("x").distinct().mapInArrow(_packed, "kind string, rows bigint, block binary"), "vector-blocks")
        found = cls(blocks, 0, [])
        totals = [int(v) for v in found.summed(lambda x: np.array([len(x), *x.sum(0, "int64").tolist()], object), "decimal(38,0)")]
        return cls(blocks, totals[0], totals[1:]) if totals else found

    def summed(self, share: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """``share``, a matrix of a block of vectors, summed over all blocks."""
        cells = self.blocks.mapInArrow(partial(_shares, share=share), f"cell bigint, value {kind}")
        return np.array([r[1] for r in cells.groupBy("cell").agg(F.sum("value")).orderBy("cell").collect()])

    def centre(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that takes the mean off vectors: first its whole part, then the exact rest."""
        whole = np.array([s // self.count for s in self.sums])
        rest = np.array([s % self.count / self.count for s in self.sums])
        return lambda x: (x - whole) - rest

    def trace(self) -> float:
        """The sum of all variances."""
        centre = self.centre()
        return float(self.summed(lambda x: (centre(x) ** 2).sum(0)).sum()) / self.count

    def times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``directions``, in one pass over the vectors."""
        centre = self.centre()

        def share(x: np.ndarray) -> np.ndarray:
            y = centre(x)
            return y.T @ (y @ directions)
        return self.summed(share).reshape(directions.shape) / self.count


def minres(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``times(t) = right``, column by column, after ``steps`` steps of MINRES for a symmetric ``times``."""
    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=np.abs(b) > 1e-300)

    size = np.linalg.norm(right, axis=0)
    v, before, beta = over(right, np.broadcast_to(size, right.shape)), np.zeros_like(right), np.zeros_like(size)
    out, w, w_before, rest = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right), size.copy()
    cos, sin, cos_before, sin_before = np.ones_like(size), np.zeros_like(size), np.ones_like(size), np.zeros_like(size)
    for _ in range(steps):
        u = times(v) - beta * before
        alpha = (v * u).sum(0)
        u -= alpha * v
        after = np.linalg.norm(u, axis=0)
        # the new column of the tridiagonal matrix, turned by the two rotations before and by its own
        far, mid = sin_before * beta, cos_before * beta
        near, own = cos * mid + sin * alpha, cos * alpha - sin * mid
        length = np.hypot(own, after)
        cos_before, sin_before, cos, sin = cos, sin, over(own, length), over(after, length)
        w, w_before = over(v - near * w - far * w_before, np.broadcast_to(length, v.shape)), w
        out += cos * rest * w
        rest = -sin * rest
        v, before, beta = over(u, np.broadcast_to(after, u.shape)), v, after
    return out


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``bases``."""
    basis = np.hstack(bases)
    size = np.linalg.norm(new, axis=0)
    new = new[:, size > 0] / size[size > 0]
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, singular, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, singular > 1e-10]
    return new


def leading_components(times: Callable[[np.ndarray], np.ndarray], size: int, count: int, inner_steps: int = INNER_STEPS,
                       seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of the symmetric matrix of ``size`` rows behind ``times``.

    Residuals end below ``size`` times the rounding error of the largest eigenvalue. Components are
    locked from the largest down, so none is passed over for a smaller one.
    """
    count = min(count, size)
    none = np.zeros((size, 0))
    locked, values = none, np.zeros(0)
    space = _orthonormal(np.random.default_rng(seed).standard_normal((size, min(size, 2 * count))), none)
    images = times(space)
    while True:
        ritz, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        wanted = count - locked.shape[1]
        rest = images[:, :wanted] - space[:, :wanted] * ritz[:wanted]
        rest -= locked @ (locked.T @ rest)
        least = size * np.finfo(float).eps * max([*values[:1], ritz[0], np.finfo(float).tiny])
        done = int(np.argmin([*(np.linalg.norm(rest, axis=0) <= least), False]))
        locked, values = np.hstack([locked, space[:, :done]]), np.concatenate([values, ritz[:done]])
        if done == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, images, ritz, rest = space[:, done:], images[:, done:], ritz[done:], rest[:, done:]
        open_ = rest.shape[1]
        if space.shape[1] > max(6 * count, 2 * open_):  # start again from the best part of the space
            space, images = space[:, :3 * count], images[:, :3 * count]
        near = np.hstack([locked, space[:, :open_]])

        def projected(t: np.ndarray) -> np.ndarray:
            t = t - near @ (near.T @ t)
            t = times(t) - t * ritz[:open_]
            return t - near @ (near.T @ t)
        new = _orthonormal(minres(projected, -(rest - near @ (near.T @ rest)), inner_steps), locked, space)
        if not new.shape[1]:  # the residuals are rounding errors only, or the search needs a fresh direction
            new = _orthonormal(np.random.default_rng(seed + space.shape[1]).standard_normal((size, open_)), locked, space)
        if not new.shape[1]:  # the space is complete: its components are exact but for rounding
            images = times(space)
            ritz, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
            values, locked = np.concatenate([values, ritz[::-1][:open_]]), np.hstack([locked, (space @ turn)[:, ::-1][:, :open_]])
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, images = np.hstack([space, new]), np.hstack([images, times(new)])


def _whitened(batches: Iterator[pa.RecordBatch], n: int, sums: list[int], centre: Callable[[np.ndarray], np.ndarray], axes: np.ndarray,
              explained: np.ndarray, error: float) -> Iterator[pa.RecordBatch]:
    k = axes.shape[1]
    whole, rest = np.array([s // n for s in sums]), [s % n for s in sums]
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            x = _matrix(part.column(1)) - SHIFT
            far = x - whole
            if n * (int(np.abs(far).max()) + 1) < 2 ** 62 // x.shape[1] and (n * (float(np.abs(far).max()) + 1)) ** 2 * x.shape[1] < 2 ** 62:
                deviation = ((n * far - np.array(rest)) ** 2).sum(1).tolist()
            else:  # whole numbers of any length; null where the result exceeds a long
                deviation = [sum((n * a - b) ** 2 for a, b in zip(row, rest)) for row in far.tolist()]
                deviation = [d if d < 2 ** 63 else None for d in deviation]
            ids = part.column(0).take(pa.array(np.repeat(np.arange(len(x)), k)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.tile(np.arange(1, k + 1, dtype="int32"), len(x))), pa.array(np.full(len(x) * k, n)),
                 pa.array([d for d in deviation for _ in range(k)], pa.int64()), pa.array((centre(x) @ axes).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, error))], [c.split()[0] for c in WHITENED.split(", ")])


def whitened(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector of ``vectors`` (``vec_id``, ``column``) and leading component, with the vector's whitened value.

    Components come from the distinct vectors (``n``), so copies carry no extra weight; those without
    any variance are left out, as nothing can scale them to one. ``deviation`` is the exact squared distance from the mean
    times ``n`` squared (null beyond 64 bits), ``explained`` the component's share of all variance and
    ``identity_error`` the largest difference between the whitened vectors' covariance and the identity.
    Repeated rows are all returned; see :func:`quantised` for the rows that are dropped.
    """
    rows = quantised(vectors, column)
    fit = Vectors.of(rows)
    trace = fit.trace() if fit.count else 0.0
    if trace <= 0:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    values, axes = leading_components(fit.times, len(fit.sums), components)
    some = values > len(fit.sums) * np.finfo(float).eps * values[0]
    values, axes = values[some], axes[:, some] / np.sqrt(values[some])
    centre = fit.centre()

    def share(x: np.ndarray) -> np.ndarray:
        y = centre(x) @ axes
        return np.vstack([y.T @ y, y.sum(0)])
    *products, sums = fit.summed(share).reshape(len(values) + 1, -1) / fit.count
    error = float(np.abs(np.array(products) - np.outer(sums, sums) - np.eye(len(values))).max())
    return rows.mapInArrow(partial(_whitened, n=fit.count, sums=fit.sums, centre=centre, axes=axes, explained=values / trace, error=error), WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading components of every embedding, whitened."""
    return whitened(table(spark, folder, "embeddings"))
