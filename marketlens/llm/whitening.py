"""Whitening of vectors: principal components to double precision, without the covariance matrix.

The leading eigenvectors come from a block Jacobi-Davidson search.  It keeps a
small subspace, takes the best approximations in it (Rayleigh-Ritz), locks
those that are exact to double precision, and widens the subspace by solving a
correction equation for each of the others with a few steps of MINRES.  All it
asks of the data are products of the covariance with a few vectors at once,
each a pass over the centred rows by Spark, so the work holds for long vectors
and any number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.checkpoints import materialize

COMPONENTS = 16
#: Entries are taken in parts of one in ``SCALE``, rounded down, from ``-OFFSET`` up.
SCALE = 64
OFFSET = 1_000_000
#: Steps of each inner solution.
INNER_STEPS = 6
#: Vectors multiplied at a time.
BLOCK = 8192

Product = Callable[[np.ndarray], np.ndarray]


def scaled_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows with ``x``, the vector in whole steps.

    Null and empty vectors are left out, and so are those with an entry that is
    null, not finite or too large for whole steps, and those that are not as
    long as most are.
    """
    most = float(1 << 40)
    fits = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < most))
    kept = rows.where((F.size(column) > 0) & fits)
    usual = kept.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    steps = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)
    return kept.where(F.size(column) == (usual["size"] if usual else 0)).withColumn("x", steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class Centred:
    """Distinct vectors ``x``, how many they are, and the sums of their entries."""

    rows: DataFrame
    count: int
    sums: np.ndarray

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all rows of what ``part`` gives for some of them, centred."""
        count, sums = self.count, self.sums

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for at in range(0, len(batch), BLOCK):
                    found = part(centred(_matrix(batch["x"].slice(at, BLOCK)), count, sums)).ravel()
                    total = found if total is None else total + found
            if total is not None:
                columns = [pa.array(np.arange(len(total))), pa.array(total)]
                yield pa.record_batch(columns, ["place", "value"])

        sums_by_place = self.rows.select("x").mapInArrow(add, "place long, value double").groupBy("place")
        found = sums_by_place.agg(F.sum("value").alias("value")).toArrow().sort_by("place")
        return found["value"].to_numpy()

    def product(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance times ``vectors``, which are columns."""
        return self.total(lambda rows: rows.T @ (rows @ vectors)).reshape(vectors.shape) / self.count


def centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean.  The difference is taken between whole numbers, so nothing is lost in it."""
    return ((x - OFFSET) * count - (sums - OFFSET * count)) / count


def squared_deviations(x: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """The sum of each row's squared ``count * x - sums``, exactly; None where no long holds it."""
    off = (x - OFFSET) * count - (sums - OFFSET * count)
    if np.square(off.astype(float)).sum(axis=1).max(initial=0) < 2.0**62:
        return np.square(off).sum(axis=1).tolist()
    exact = [sum(entry * entry for entry in row) for row in off.tolist()]
    return [total if total < 1 << 63 else None for total in exact]


def _orthonormal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What ``vectors`` add to an orthonormal ``basis``, as an orthonormal basis itself."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
        lengths = np.linalg.norm(vectors, axis=0)
        vectors = vectors[:, lengths > 0] / lengths[lengths > 0]
        if vectors.size:
            left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
            vectors = left[:, sizes > 1e-10]
    return vectors


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, column by column, for a symmetric product.

    The columns go ahead together, so that a step is a single product.  A
    column that is solved stays as it is.
    """
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    done = beta <= tiny
    scale = np.where(done, 1.0, beta)
    v, v_before = right / scale, np.zeros_like(right)
    left, cosine, sine = beta.copy(), -np.ones_like(beta), np.zeros_like(beta)
    beta_now, delta, epsilon = np.zeros_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    x, w, w_before = (np.zeros_like(right) for _ in range(3))
    for _ in range(steps):
        y = product(v) - beta_now * v_before
        alpha = (v * y).sum(axis=0)
        y = y - alpha * v
        beta_next = np.linalg.norm(y, axis=0)
        # The last rotation applied to the new column of the tridiagonal matrix, then the next one.
        epsilon_before, delta_now = epsilon, cosine * delta + sine * alpha
        gamma_bar = sine * delta - cosine * alpha
        epsilon, delta = sine * beta_next, -cosine * beta_next
        gamma = np.hypot(gamma_bar, beta_next)
        done = done | (gamma <= 1e-14 * scale.max(initial=1.0))
        gamma = np.where(done, 1.0, gamma)
        cosine, sine = gamma_bar / gamma, beta_next / gamma
        w, w_before = (v - epsilon_before * w_before - delta_now * w) / gamma, w
        x = np.where(done, x, x + cosine * left * w)
        left = left * sine
        done = done | (beta_next <= 1e-14 * np.abs(alpha).max(initial=1.0))
        v, v_before, beta_now = y / np.where(done, 1.0, beta_next), v, beta_next
        if done.all():
            break
    return x


def leading_eigenvectors(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix.

    ``product`` multiplies the matrix, ``size`` wide, with columns.  Vectors are
    locked once their residual is down to what rounding leaves.
    """
    wanted = min(wanted, size)
    basis = _orthonormal(np.random.default_rng(5).normal(size=(size, min(size, 2 * wanted))), np.zeros((size, 0)))
    image, least = product(basis), np.inf
    while True:
        within = basis.T @ image
        values, turns = np.linalg.eigh((within + within.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors = basis @ turns[:, :wanted]
        residuals = image @ turns[:, :wanted] - vectors * values[:wanted]
        lengths = np.linalg.norm(residuals, axis=0)
        open_ones = lengths > 8 * np.finfo(float).eps * np.sqrt(size) * max(values[0], 0.0)
        # A whole space has no better vectors; nor does a search that only stirs rounding errors.
        stirring = lengths.max() < 1e-12 * values[0] and lengths.max() >= least / 2
        if not open_ones.any() or basis.shape[1] == size or stirring:
            return values[:wanted], vectors
        least = min(least, lengths.max())

        def apart(y: np.ndarray) -> np.ndarray:
            return y - vectors @ (vectors.T @ y)

        shifts = values[:wanted][open_ones]
        steps = minres(lambda y: apart(product(apart(y)) - y * shifts), -apart(residuals[:, open_ones]), INNER_STEPS)
        if basis.shape[1] > max(6 * wanted, 64):
            best = turns[:, : 2 * wanted]
            basis, image = basis @ best, image @ best
        added = _orthonormal(np.hstack([apart(steps), residuals[:, open_ones]]), basis)
        if not added.shape[1]:
            return values[:wanted], vectors
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])


def whiten(rows: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """Each row's place along the leading components, in standard deviations of the distinct vectors.

    Returns vec_id and, for each component (from 1, the widest first):
    n (distinct vectors), deviation (the squared distance from the mean in whole
    steps, times n squared; null beyond the range of long), whitened, explained (the
    component's share of all variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity).  Repeated rows keep a result each but count
    once for the components.  Components without variance are left out; where
    nothing varies, the result is empty.  :func:`scaled_vectors` says which rows take no part.
    """
    kept = scaled_vectors(rows.select("vec_id", column), column).select(F.col("vec_id").cast("long"), "x")
    distinct = materialize(kept.select("x").distinct())
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")

    entries = distinct.select(F.posexplode("x").alias("place", "entry")).groupBy("place")
    found = entries.agg(F.sum("entry").alias("sum"), F.count("*").alias("n")).orderBy("place").collect()
    if not found:
        return rows.sparkSession.createDataFrame([], schema)
    count, sums = found[0]["n"], np.array([r["sum"] for r in found])
    fit = Centred(distinct, count, sums)
    variance = float(fit.total(lambda part: np.square(part).sum(keepdims=True))[0]) / count
    if variance == 0:
        return rows.sparkSession.createDataFrame([], schema)
    values, vectors = leading_eigenvectors(fit.product, len(sums), components)
    real = values > len(sums) * 1e-13 * values[0]
    values, vectors = values[real], vectors[:, real]
    to_white = vectors / np.sqrt(values)

    def products(part: np.ndarray) -> np.ndarray:
        white = part @ to_white
        return white.T @ white

    covariance = fit.total(products).reshape(len(values), -1) / count
    error = float(np.abs(covariance - np.eye(len(values))).max())
    shares = values / variance
    number = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BLOCK):
                batch = whole.slice(at, BLOCK)
                x = _matrix(batch["x"])
                white = centred(x, count, sums) @ to_white
                row = pa.array(np.repeat(np.arange(len(x)), number))
                columns = {
                    "vec_id": batch["vec_id"].take(row),
                    "component": np.tile(np.arange(1, number + 1, dtype=np.int32), len(x)),
                    "n": np.full(white.size, count),
                    "deviation": pa.array(squared_deviations(x, count, sums), pa.int64()).take(row),
                    "whitened": white.ravel(),
                    "explained": np.tile(shares, len(x)),
                    "identity_error": np.full(white.size, error),
                }
                yield pa.record_batch([pa.array(c) for c in columns.values()], list(columns))

    return kept.mapInArrow(project, schema)
