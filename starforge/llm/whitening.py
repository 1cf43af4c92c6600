"""Whitening of embeddings: projection on the principal components, each scaled to variance one.

Components come in short floats from an ordinary eigenvalue routine and are then corrected in extended
precision by Ogita and Aishima's iteration, which takes only matrix products and doubles the number of
right digits each time. Where eigenvalues lie too close together for it, the cluster's own small
eigenvalue problem is solved within the space that its vectors span. Spark sums up the covariance; only
matrices of the size dimension x dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import keep

COMPONENTS = 16
# A component is expressed in steps of 1/64 and shifted to be positive.
STEPS = 64
SHIFT = 1_000_000
BATCH_ROWS = 4096
MAX_ITERATIONS = 40
MOMENTS_SCHEMA = "i int, total double, products array<double>"


@dataclass
class Whitening:
    """What whitening a table found: sizes of the fit list, and its components by falling variance."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total_variance: float
    identity_error: float = float("nan")

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows: deviations from the mean on each component, over its standard deviation."""
        return (self.rows * x - self.sums) / self.rows @ (self.vectors / np.sqrt(self.variances))


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float]:
    """One iteration: better eigenvectors of ``a``, in its precision, and the largest change made."""
    one, size = np.eye(len(a), dtype=a.dtype), float(np.linalg.norm(a.astype(float)))
    r, s = one - x.T @ x, x.T @ (a @ x)
    r, s = (r + r.T) / 2, (s + s.T) / 2  # rounding must not tell the two halves apart
    values = np.diag(s) / (1 - np.diag(r))
    close = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + size * np.linalg.norm(r.astype(float)))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    correction = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
    x, change = x + x @ correction, float(np.abs(correction).max())
    order = np.argsort(-values, kind="stable")
    for cluster in np.split(order, np.flatnonzero(-np.diff(values[order]) > close) + 1):
        if len(cluster) > 1:
            within = x[:, cluster]
            inner = within.T @ (a @ within)
            inner = (inner - np.eye(len(cluster), dtype=a.dtype) * (np.trace(inner) / len(cluster))).astype(float)
            mixed = float(np.abs(inner - np.diag(np.diag(inner))).max())
            if mixed > np.finfo(a.dtype).eps * size:
                x[:, cluster] = within @ np.linalg.eigh(inner)[1].astype(a.dtype)
                change = max(change, mixed / size)
    return x, change


def refined_eigenvectors(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors (columns) of a symmetric matrix, from approximate eigenvectors.

    Double precision brings them close; the last steps use extended precision, whose products are slower.
    Vectors of equal eigenvalues are any orthonormal ones of their space.
    """
    x = vectors
    for precision, iterations, enough in ((np.float64, MAX_ITERATIONS, 1e-12), (np.longdouble, 3, 1e-17)):
        a, x = matrix.astype(precision), x.astype(precision)
        for _ in range(iterations):
            x, change = _corrected(a, x)
            if change < enough:
                break
    x = x / np.sqrt((x * x).sum(0))
    values = ((a @ x) * x).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sums of products of the rows that ``rows_of`` makes of the column x, over all tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products = 0.0, 0.0
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                y = rows_of(_matrix(batch.column(0).slice(at, BATCH_ROWS)))
                total, products = total + y.sum(0), products + y.T @ y
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total),
                                              pa.array(list(products))], names=["i", "total", "products"])

    parts = vectors.select("x").mapInArrow(run, MOMENTS_SCHEMA)
    # Added up place by place: the driver gets one number for each pair of dimensions.
    cells = (parts.select("i", "total", F.posexplode("products").alias("j", "product"))
             .groupBy("i", "j").agg(F.sum("total").alias("total"), F.sum("product").alias("product")).orderBy("i", "j").toPandas())
    size = int(cells["j"].max()) + 1
    products = cells["product"].to_numpy().reshape(-1, size)
    return cells["total"].to_numpy().reshape(-1, size)[:, 0], products


def in_steps(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, x): each component c as the whole number floor(64 c) + 1,000,000.

    Vectors that are null or empty, or hold a null or non-finite component, drop out.
    """
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    x = F.transform(vector_col, lambda c: (F.floor(c.cast("double") * STEPS) + SHIFT).cast("long"))
    return vectors.where(usable & (F.size(vector_col) > 0)).select(F.col(id_col).cast("long").alias("vec_id"), x.alias("x"))


def fit(stepped: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from each distinct x of ``in_steps`` once; None if there is nothing to learn from.

    Only components with some variance count, so there can be fewer than asked for.
    """
    distinct = keep(stepped.select("x").distinct(), "fit-list")
    size = F.size("x")
    lengths = distinct.agg(F.count(F.lit(1)).alias("rows"), F.min(size).alias("least"), F.max(size).alias("most")).first()
    if not lengths.rows:
        return None
    if lengths.least != lengths.most:
        raise ValueError(f"vectors have {lengths.least} to {lengths.most} components; whitening needs equal lengths")
    rows = int(lengths.rows)
    sums = np.array(distinct.agg(*[F.sum(F.col("x")[i]) for i in range(lengths.most)]).first(), np.int64)
    # Whole numbers near the mean: their products stay exact, and the rest of the mean is below one.
    middle = np.array([round(int(s) / rows) for s in sums], np.int64)
    total, products = _moments(distinct, lambda x: (x - middle).astype(float))
    rest = total.astype(np.longdouble) / rows
    covariance = (products.astype(np.longdouble) / rows - np.outer(rest, rest))
    rough = np.linalg.eigh(covariance.astype(np.float32))[1]
    values, vectors = refined_eigenvectors(covariance, rough)
    useful = int((values[:components] > 1e-12 * max(values[0], 0)).sum()) if values[0] > 0 else 0
    found = Whitening(rows, sums, values[:useful], vectors[:, :useful], float(np.trace(covariance)))
    if useful:
        total, products = _moments(distinct, found.project)
        found.identity_error = float(np.abs(products / rows - np.outer(total, total) / rows ** 2 - np.eye(useful)).max())
    return found


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: vec_id, component (from 1, by falling variance), n (distinct
    vectors learned from), deviation (the summed squares of n x - sums, exact; null beyond 64 bits),
    whitened, explained (the component's share of all variance) and identity_error (how far the whitened
    covariance is from the identity at most).

    Vectors that are null or empty or hold a null, infinite or undefined component drop out. Repeated rows
    are learned from once and returned as often as they occur. Directions without variance have no rows,
    so equal vectors and an empty table give none. Vectors must have equal lengths.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    stepped = in_steps(vectors, id_col, vector_col)
    found = fit(stepped, components)
    if found is None or not len(found.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(found.variances)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                x = _matrix(part.column("x"))
                apart = found.rows * x - found.sums
                squares = (apart * apart).sum(1)
                too_large = (apart.astype(float) ** 2).sum(1) > 2.0 ** 62.99
                columns = [part.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                           np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)), np.full(len(x) * count, found.rows),
                           pa.array(np.repeat(squares, count), mask=np.repeat(too_large, count)), found.project(x).ravel(),
                           np.tile(found.variances / found.total_variance, len(x)), np.full(len(x) * count, found.identity_error)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    return stepped.mapInArrow(run, schema)
