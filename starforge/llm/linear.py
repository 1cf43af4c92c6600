"""Small linear models fitted on the driver, and the bounded labelled samples they learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, per_class: bool = False,
                    id_col: str = "doc_id") -> pa.Table:
    """At most ``rows`` rows of ``docs`` with their ``label`` (0 or 1), picked by a hash of the id.

    A document labelled more than once counts as 1 if any label says so; null labels do not count. With
    ``per_class``, up to half of the rows are of each class.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
             .where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).groupBy("id").agg(F.max("label").alias("label")))
    order = F.xxhash64("id"), F.col("id")
    wanted = [known.where(F.col("label") == value).orderBy(*order).limit(rows // 2) for value in (0, 1)] if per_class else [
        known.orderBy(*order).limit(rows)]
    picked = wanted[0] if len(wanted) == 1 else wanted[0].union(wanted[1])
    joined = docs.withColumnRenamed(id_col, "id").join(F.broadcast(picked), "id")
    return joined.orderBy(*order, F.xxhash64("text")).limit(rows).toArrow()


def with_bias(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, weights: np.ndarray | None = None) -> np.ndarray:
    """Coefficients, the bias last, of a ridge logistic regression, by Newton's method."""
    x, w = with_bias(x), np.zeros(x.shape[1] + 1)
    weights = np.ones(len(y)) if weights is None else weights
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = probability(x @ w)
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(penalty),
                               x.T @ (weights * (p - y)) + penalty * w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Coefficients, the bias last, of a support vector machine with squared hinge loss, by Newton's method.

    ``y`` is 0 or 1; both classes weigh the same.
    """
    x, sign = with_bias(x), 2.0 * y - 1
    weight = cost * np.where(y > 0, len(y) / max(1, 2 * y.sum()), len(y) / max(1, 2 * (1 - y).sum()))
    w, support = np.zeros(x.shape[1]), None
    for _ in range(30):
        inside = sign * (x @ w) < 1
        if support is not None and (inside == support).all():
            break
        support = inside
        part = x[support] * weight[support][:, None]
        w = np.linalg.solve(part.T @ x[support] + np.eye(x.shape[1]), part.T @ sign[support])
    return w


def probability(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -35, 35)))
