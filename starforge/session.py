"""Session-level settings the jobs read: checkpoint folder, warehouse folder, size limits.

Nothing here creates a session. Jobs run inside the caller's session and take their shared
storage locations from it, so the same code runs on a laptop and on a cluster.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.starforge.warehouse.dir"
BROADCAST_ROWS_CONF = "spark.starforge.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

_RUN_ID = uuid.uuid4().hex[:12]


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    Intermediate tables that cut lineage are written below it, so on a cluster it must be
    storage every executor can reach. When the session names none, a folder below the
    session's warehouse folder (``spark.sql.warehouse.dir``) is used and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_starforge_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the checkpoint folder, unique to this call."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/starforge-{_RUN_ID}/{label}-{uuid.uuid4().hex[:10]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    This cuts lineage, so a result that depends on sampling or on shuffle arrival order is
    computed exactly once, and later readers get column pruning and file statistics.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_counted(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the row count, observed during the write."""
    obs = Observation()
    path = scratch_path(df.sparkSession, label)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return df.sparkSession.read.parquet(path), int(obs.get["rows"])


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` over the default parallelism when it has fewer partitions.

    A small input can arrive as one or two splits (one Parquet row group each); spreading
    it first lets the CPU-heavy parsing use every core. Hash partitioning needs no sort
    (unlike round-robin), and large inputs are left as they are.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def broadcast_row_limit(spark: SparkSession) -> int:
    """Largest row count of a lookup side that jobs will broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which warehouses for source folders are kept by default."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starforge"


def default_warehouse(spark: SparkSession, source_dir: str) -> str:
    """The warehouse folder that jobs over ``source_dir`` publish to unless told otherwise."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{warehouse_root(spark)}/sales_star_{tag}"
