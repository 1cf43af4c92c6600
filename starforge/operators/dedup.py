"""Keep the last row per key in source order, as one partial + final aggregate.

``dropDuplicates`` keeps an arbitrary row. Here the whole row of the greatest source
position wins, nulls included, via ``max_by`` over a struct of the attributes. The partial
aggregate runs map-side, so a key holding a third of all rows is reduced before the
shuffle instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.lookup import lookup
from starforge.session import materialize_counted


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    attributes: Sequence[str],
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per ``keys`` with the ``attributes`` of its row greatest in ``order``.

    ``extra`` adds further aggregates over each key's rows (counts, flags, ...).
    """
    position = F.struct(*[F.col(c) for c in order])
    last = F.max_by(F.struct(*[F.col(c) for c in attributes]), position).alias("_last")
    aggs = [last] + [c.alias(name) for name, c in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_last")[c].alias(c) for c in attributes], *(extra or {}).keys())


def last_rows(df: DataFrame, keys: Sequence[str], position: str, label: str = "last_rows") -> DataFrame:
    """The rows of ``df`` with the greatest ``position`` of their ``keys``; ``position`` is a unique number.

    Spark aggregates numbers in a hash table, but sorts all rows of a task to aggregate texts. So on large
    inputs the last rows are found by number first, and only they are read with their texts.
    """
    last = df.groupBy(*keys).agg(F.max(position).alias(position)).select(position)
    stored, rows = materialize_counted(last, label)
    return lookup(df, stored, position, rows=rows, how="left_semi")
