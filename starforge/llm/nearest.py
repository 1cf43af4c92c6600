"""Approximate nearest neighbours by inner product, with an adaptive scan over the dimensions.

Vectors are dealt to lists around centroids, and a query looks into the lists whose centroids are
nearest. There it reads the candidates' coordinates a block of columns at a time. All vectors were
rotated at random beforehand, so the part of a distance seen so far estimates the whole, with a known
spread; a candidate is abandoned as soon as a test says that it lies beyond the best found. What is
left is scored exactly on the original vectors.

The largest inner product is the least distance once each vector has one more coordinate that brings
all of them to the same length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.storage import keep

NEIGHBOURS = 20
# Vectors the centroids are fitted on, and the most centroids.
SAMPLE_ROWS = 20_000
MAX_LISTS = 4096
PROBED_SHARE = 0.6
# Each query's lists hold at least so many vectors, so small tables are searched in full.
LEAST_SEEN = 4000
LEAST_PROBED = 8
# Coordinates read before each test, and the test's width in standard deviations.
COLUMNS, SPREAD = 16, 2.1
# Share of the pairs of query and vector below which those left are followed one by one.
FEW_PAIRS = 0.05
# Most candidates, and most queries, that one task compares at once.
BLOCK = 4096
SEED = 11


class Index(NamedTuple):
    rotation: np.ndarray
    centroids: np.ndarray
    length: float
    counts: np.ndarray | None = None

    def rotated(self, vectors: np.ndarray, is_query: bool = False) -> np.ndarray:
        rest = 0.0 if is_query else np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(1), 0))
        return np.column_stack([vectors, np.broadcast_to(rest, len(vectors))]) @ self.rotation

    def distances(self, rotated: np.ndarray) -> np.ndarray:
        return (self.centroids ** 2).sum(1) - 2 * rotated @ self.centroids.T


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector array<double>) without null or zero vectors, and those with null or non-finite components."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def fit(vectors: DataFrame, count: int, length: float, sample_rows: int = SAMPLE_ROWS) -> Index:
    """Rotation and centroids, from the ``sample_rows`` vectors with the least hashes."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow().column("vector")
    known = np.array(sample.to_pylist(), np.float64)
    random = np.random.default_rng(SEED)
    rotation = np.linalg.qr(random.normal(size=(known.shape[1] + 1,) * 2))[0]
    index = Index(rotation, np.zeros((1, 1)), length)
    points = index.rotated(known)
    lists = int(min(MAX_LISTS, len(points), max(1, round(count ** 0.5))))
    index = index._replace(centroids=points[random.choice(len(points), lists, replace=False)])
    for _ in range(12):
        own = index.distances(points).argmin(1)
        sums, sizes = np.zeros_like(index.centroids), np.bincount(own, minlength=lists)
        np.add.at(sums, own, points)
        index = index._replace(centroids=np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], index.centroids))
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _dealt(index: Index, probed: int, neighbours: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows with the list of each vector or, if ``probed``, of each of the lists that a query looks into.

    Those are the nearest ``probed`` lists, and more if they hold no more than ``neighbours`` vectors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                distances = index.distances(index.rotated(_matrix(batch.column("vector")), is_query=probed > 0))
                if probed:
                    order = distances.argsort(1, kind="stable")
                    enough = (index.counts[order].cumsum(1) <= neighbours).sum(1) + 1
                    taken = np.minimum(np.maximum(enough, probed), order.shape[1])
                    lists = order[np.arange(order.shape[1]) < taken[:, None]]
                    batch = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), taken)))
                else:
                    lists = distances.argmin(1)
                yield pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int32)), *batch.columns], names=["list", "vec_id", "vector"])
    return run


def _room(limit: np.ndarray, read: int, width: int) -> np.ndarray:
    """The largest partial distance over ``read`` columns with which a vector may still lie within ``limit``."""
    return limit * ((1 + SPREAD / read ** 0.5) ** 2 * read / width if read < width else 1) + 1e-9


def scan(index: Index, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
         neighbours: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best of the given vectors: query index, vector index and exact inner product."""
    x, q = index.rotated(vectors), index.rotated(queries, is_query=True)
    width = x.shape[1]
    best: tuple[np.ndarray, ...] = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    limit = np.full(len(q), np.inf)  # squared distance of the worst neighbour kept so far
    step = max(4 * neighbours, 512)
    for at in range(0, len(x), step):
        seen, near, followed = np.zeros((len(q), len(x[at:at + step]))), ids[at:at + step] != query_ids[:, None], None
        for column in range(0, width, COLUMNS):
            some, ask = x[at:at + step, column:column + COLUMNS], q[:, column:column + COLUMNS]
            room = _room(limit, column + COLUMNS, width)
            if followed is None:  # many pairs are left: all at once
                seen += (ask ** 2).sum(1)[:, None] + (some ** 2).sum(1) - 2 * ask @ some.T
                near &= seen <= room[:, None]
                if np.count_nonzero(near) < FEW_PAIRS * near.size:
                    followed = query, own = np.nonzero(near)
                    seen = seen[query, own]
            else:  # few are left: each on its own
                query, own = followed
                seen = seen + ((some[own] - ask[query]) ** 2).sum(1)
                left = seen <= room[query]
                followed, seen = (query[left], own[left]), seen[left]
        query, own = followed if followed is not None else np.nonzero(near)
        own = own + at
        # Row by row, so that equal vectors have equal scores.
        score = (vectors[own] * queries[query]).sum(1)
        query, own, score = (np.concatenate(both) for both in zip(best, (query, own, score)))
        order = np.lexsort((ids[own], -score, query))
        query, own, score = query[order], own[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = query, own, score = tuple(a[rank < neighbours] for a in (query, own, score))
        last = rank[rank < neighbours] == neighbours - 1
        limit[query[last]] = (queries[query[last]] ** 2).sum(1) + index.length ** 2 - 2 * score[last]
    return best


def search(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, id_col: str = "vec_id",
           vector_col: str = "embedding", sample_rows: int = SAMPLE_ROWS, probed_share: float = PROBED_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest vectors by inner product, nearest first.

    Ties go to the smaller vec_id, and a query does not find its own id. Null and zero vectors, and
    those with null or non-finite components, take no part on either side; all others must have
    equally many components. If there are fewer candidates than ``neighbours``, all are returned.
    No vectors give an empty result. Every vector is indexed but those that cannot be found: of equal
    vectors only the first ``neighbours + 1`` by id can ever be among the nearest.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = keep(usable(vectors, id_col, vector_col).withColumn("copy", F.row_number().over(copies))
                    .where(F.col("copy") <= neighbours + 1).drop("copy"), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = distinct.agg(F.count(F.lit(1)), F.max(length)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit(distinct, count, longest, sample_rows)
    schema = "list int, vec_id long, vector array<double>"
    listed = keep(distinct.mapInArrow(_dealt(index, 0, neighbours), schema), "lists")
    sizes = {r["list"]: r["n"] for r in listed.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()}
    index = index._replace(counts=np.array([sizes.get(i, 0) for i in range(len(index.centroids))]))
    probed = max(LEAST_PROBED, round(len(index.centroids) * probed_share))
    asked = usable(queries, id_col, vector_col).mapInArrow(_dealt(index, probed, max(neighbours, LEAST_SEEN)), schema)
    asked = keep(asked, "queries")

    def blocks(rows: DataFrame) -> DataFrame:
        """(list, parts): into how many blocks the rows of a list are dealt; one row per list."""
        return rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))

    parts = F.broadcast(blocks(listed).join(blocks(asked).withColumnRenamed("parts", "query_parts"), "list"))

    def dealt(rows: DataFrame, own: str, other: str, part: str, others: str) -> DataFrame:
        return (rows.join(parts, "list").withColumn(part, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                .withColumn(others, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("list", "part", "query_part", "vec_id", "vector"))

    def compare(found: pa.Table, asking: pa.Table) -> pa.Table:
        if not found.num_rows or not asking.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, query_ids = found.column("vec_id").to_numpy(), asking.column("vec_id").to_numpy()
        x, q = (_matrix(t.column("vector").combine_chunks()) for t in (found, asking))
        results = []
        for at in range(0, len(q), 256):
            query, own, score = scan(index, ids, x, query_ids[at:at + 256], q[at:at + 256], neighbours)
            results.append((query_ids[at + query], ids[own], score))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))))

    keys = ("list", "part", "query_part")
    pairs = (dealt(listed, "parts", "query_parts", "part", "query_part").groupBy(*keys)
             .cogroup(dealt(asked, "query_parts", "parts", "query_part", "part").groupBy(*keys))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
