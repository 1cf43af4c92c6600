"""Placement of rows on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own (an offset and a
skip derived from its name). Shards take turns, each claiming its most preferred free slot,
until the table is full. All shards so own equally many slots, give or take one, and a shard
that joins or leaves moves few slots between the others. A row's key is hashed to a slot, and
the broadcast table names the shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
HASH_SEED = 7


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the index of the shard that owns it. ``size`` must be a prime above the shard count."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if not _is_prime(size) or size <= len(shards):
        raise ValueError("the table size must be a prime larger than the number of shards")
    next_slot, skips = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode("utf-8")).digest()
        next_slot.append(int.from_bytes(digest[:8], "big") % size)
        skips.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    table, free = [-1] * size, size
    while True:
        for shard, skip in enumerate(skips):
            slot = next_slot[shard]
            while table[slot] >= 0:
                slot = (slot + skip) % size
            table[slot], next_slot[shard] = shard, (slot + skip) % size
            free -= 1
            if not free:
                return table


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """(slot int, shard string), one row per slot."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*[F.lit(name) for name in shards])
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))


def place(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE,
          hot_share: float = 0.5) -> DataFrame:
    """(key, copy, slot, shard), one row per row of ``rows``.

    All rows of a key go to one shard, unless the key has more than ``hot_share`` of a shard's
    fair number of rows. Such a key is split over as many slots as it holds such portions; ``copy``
    numbers them and is 0 for other keys. At most ``shards / hot_share`` keys can be that
    frequent, so their list is small enough to broadcast. A null key is a key like any other.
    An empty input gives an empty result; other columns are ignored.
    """
    spark = rows.sparkSession
    keyed = rows.select(F.col(key).alias("key"))
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    portion = max(1.0, keyed.count() * hot_share / len(shards))
    hot = (counts.where(F.col("n") > portion)
           .select(F.col("key").alias("hot_key"), F.ceil(F.col("n") / portion).cast("int").alias("portions")))
    spread = (keyed.join(F.broadcast(hot), F.col("key").eqNullSafe(F.col("hot_key")), "left")
              .select("key", F.when(F.col("portions").isNull(), 0)
                      .otherwise(F.floor(F.rand(HASH_SEED) * F.col("portions"))).cast("int").alias("copy")))
    slots = F.pmod(F.xxhash64("key", "copy"), F.lit(size)).cast("int")
    return (spread.withColumn("slot", slots)
            .join(F.broadcast(slot_table(spark, shards, size)), "slot")
            .select(F.col("key").alias(key), "copy", "slot", "shard"))
