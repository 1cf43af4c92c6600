"""Dense 1..N numbering of rows in a global order.

An unpartitioned ``row_number()`` window sends every row to one task. ``sequence_rows``
instead range-partitions on the order columns, sorts each partition, tags every row with
its partition and local position, and cuts lineage there (range bounds come from sampling
and shuffle arrival order varies, so the tags must be computed once). The per-partition
counts (one per partition, so bounded by the partition count) are prefix-summed into
offsets and broadcast back.

``rank_small`` is the plain window form, kept for inputs whose size has a fixed bound
(the days of a calendar, the minutes of a day).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialize

_PART = "_seq_part"
_POS = "_seq_pos"
_OFF = "_seq_off"
# Rows that one task sorts: wide lines of half a kilobyte then take some 250 MB.
ROWS_PER_RANGE = 500_000


@dataclass
class Numbered:
    """A numbered table and its row count (known without another pass over the data)."""

    df: DataFrame
    rows: int


def sequence_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    key: str,
    *,
    partitions: int | None = None,
    label: str = "sequence",
) -> Numbered:
    """Add ``key`` = 1..N following ``order``; rows that tie on ``order`` get arbitrary keys.

    Work is spread over ``partitions`` range partitions (default: the shuffle partition
    count), so no task holds more than its share unless one value of ``order`` does. Give
    ``order`` a unique tail column when heavy ties are possible.
    """
    return number_in_partition_order(range_sorted(df, order, partitions), key, label=label)


def range_partitions(scan: DataFrame) -> int:
    """How many range partitions to number a scanned table with: the shuffle partition count, the
    scan's own split count, or as many as hold ``ROWS_PER_RANGE`` rows each, whichever is most. So a task
    sorts in memory however large the table; a split of well compressed text can hold millions of rows.
    Meant for plain scans, whose rows are counted without reading them."""
    return max(int(scan.sparkSession.conf.get("spark.sql.shuffle.partitions")), scan.rdd.getNumPartitions(),
               -(-scan.count() // ROWS_PER_RANGE))


def range_sorted(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order`` and sorted within each partition."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)


def number_in_partition_order(ordered: DataFrame, key: str, *, label: str = "sequence") -> Numbered:
    """Add ``key`` = 1..N in the order rows already have: partitions by index, then rows
    within each partition.

    ``ordered`` must come from ``range_sorted`` through narrow steps only (projections,
    filters, broadcast lookups); a filter in between simply leaves its rows out of the
    numbering. The tags are written once below the checkpoint folder before the offsets
    (one count per partition) are added.
    """
    spark = ordered.sparkSession
    pid = F.spark_partition_id()
    tagged = ordered.withColumns({
        _PART: pid,
        _POS: F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33),
    })
    tagged = materialize(tagged, label)
    offset_df, total = _partition_offsets(tagged, F.count(F.lit(1)))
    numbered = (
        tagged.join(F.broadcast(offset_df), _PART, "inner")
        .withColumn(key, F.col(_OFF) + F.col(_POS) + F.lit(1))
        .drop(_PART, _POS, _OFF)
    )
    return Numbered(numbered, total)


def _partition_offsets(tagged: DataFrame, size: Column) -> tuple[DataFrame, int]:
    """What ``size`` adds up to in the partitions before each one, and in all of them.

    One number per range partition reaches the driver: bounded by the partition count, not by the data.
    """
    sizes = sorted((r[_PART], r["_n"]) for r in tagged.groupBy(_PART).agg(size.alias("_n")).collect())
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += int(n)
    return tagged.sparkSession.createDataFrame(offsets, f"{_PART} int, {_OFF} long"), total


def total_before(df: DataFrame, order: Sequence[str], size: str, name: str, *, label: str = "totals") -> DataFrame:
    """Add ``name``: the sum of ``size`` (whole numbers, not null) over all rows that come earlier in ``order``.

    ``order`` must be unique. Sums run within range partitions, so no task holds the whole table.
    """
    tagged = materialize(range_sorted(df, order).withColumn(_PART, F.spark_partition_id()), label)
    offsets, _ = _partition_offsets(tagged, F.sum(size))
    earlier = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn(name, F.coalesce(F.sum(size).over(earlier), F.lit(0)))
            .join(F.broadcast(offsets), _PART).withColumn(name, F.col(name) + F.col(_OFF)).drop(_PART, _OFF))


def rank_small(df: DataFrame, order: Sequence[Column | str], key: str) -> DataFrame:
    """Add ``key`` = 1..N following ``order`` with one window; only for bounded inputs."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return df.withColumn(key, F.row_number().over(Window.orderBy(*cols)).cast("bigint"))
