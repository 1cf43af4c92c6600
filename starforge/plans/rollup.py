"""Aggregate the fact by dimension attributes without shuffling the fact more than once.

When every dimension involved is small enough to broadcast, the fact is joined map-side
and aggregated once (partial aggregate before the only shuffle). When one is not, the fact
is first aggregated by the surrogate keys (which shrinks it to at most one row per key
combination), then joined, then the decomposable partial results are merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import broadcast_row_limit


@dataclass(frozen=True)
class Measure:
    """An aggregate that can be computed in parts: ``partial`` over rows, then ``merge``."""

    name: str
    partial: Column
    merge: str = "sum"  # how partial results combine: sum, min or max


def count_rows(name: str = "line_count", where: Column | None = None) -> Measure:
    return Measure(name, F.count(F.lit(1)) if where is None else F.count_if(where))


def total(name: str, value: Column | str, where: Column | None = None) -> Measure:
    v = F.col(value) if isinstance(value, str) else value
    return Measure(name, F.sum(v if where is None else F.when(where, v)))


def smallest(name: str, value: Column | str) -> Measure:
    return Measure(name, F.min(value), "min")


def largest(name: str, value: Column | str) -> Measure:
    return Measure(name, F.max(value), "max")


@dataclass(frozen=True)
class Dim:
    """A dimension side of a rollup: its table, join key and row count if known."""

    df: DataFrame
    key: str
    rows: int | None = None


def _fits(dim: Dim, limit: int) -> bool:
    rows = dim.rows
    if rows is None and limit > 0:
        rows = dim.df.limit(limit + 1).count()
    return rows is not None and rows <= limit


def rollup(fact: DataFrame, dims: Sequence[Dim], by: Sequence[str], measures: Sequence[Measure],
           how: str = "inner") -> DataFrame:
    """Group ``fact`` joined to ``dims`` by ``by`` and compute ``measures``."""
    limit = broadcast_row_limit(fact.sparkSession)
    if all(_fits(d, limit) for d in dims):
        joined = fact
        for d in dims:
            joined = joined.join(F.broadcast(d.df), d.key, how)
        return joined.groupBy(*by).agg(*[m.partial.alias(m.name) for m in measures])
    keys = [d.key for d in dims]
    pre = fact.groupBy(*keys).agg(*[m.partial.alias(m.name) for m in measures])
    joined = pre
    for d in dims:
        side = F.broadcast(d.df) if _fits(d, limit) else d.df
        joined = joined.join(side, d.key, how)
    merge = {"sum": F.sum, "min": F.min, "max": F.max}
    return joined.groupBy(*by).agg(*[merge[m.merge](m.name).alias(m.name) for m in measures])
