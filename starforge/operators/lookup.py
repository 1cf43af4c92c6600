"""Many-to-one lookups whose join strategy follows a checked size.

A lookup side is broadcast only when its row count is known and at most the configured
limit (``spark.starforge.broadcast.maxRows``). Beyond it the join is left to Spark's sort-merge
join, where adaptive execution splits skewed partitions of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import broadcast_row_limit


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    rows: int | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``table`` to ``df`` on ``on``; broadcast it when ``rows`` is within the limit.

    ``rows`` is the lookup side's row count when the caller already knows it; otherwise it
    is counted here, which is one pass over the (small) lookup table.
    """
    limit = broadcast_row_limit(df.sparkSession)
    if rows is None and limit > 0:
        rows = table.limit(limit + 1).count()
    side = F.broadcast(table) if rows is not None and rows <= limit else table
    return df.join(side, on, how)
