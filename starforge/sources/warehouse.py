"""The published warehouse: star tables as Parquet folders plus a manifest written last.

Each publish writes its tables to a new folder ``<run id>/`` below the warehouse folder and then
appends its rows to ``_manifest``. Readers take the latest run whose rows are complete, so a star
that is already open stays readable during a publish, and one that stops midway changes nothing.
Folders of earlier runs are left in place; remove them once nobody reads them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from starforge.config import STAR_TABLES, TABLE_LABELS

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table_name string, row_count bigint, run_id string, published_ns bigint, source string"


class WarehouseNotReady(RuntimeError):
    """The warehouse has no complete manifest, so its tables must not be read."""


def write_table(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df``; returns the rows written (observed, no extra pass)."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def publish_tables(tables: Mapping[str, DataFrame], warehouse_dir: str, source: str = "") -> DataFrame:
    """Write the five star tables in order to a new folder, then their manifest.

    Returns the manifest as (table_name, row_count).
    """
    spark = next(iter(tables.values())).sparkSession
    run_id = uuid.uuid4().hex
    counts = {name: write_table(tables[name], f"{warehouse_dir}/{run_id}/{name}") for name in STAR_TABLES}
    rows = [(name, counts[name], run_id, time.time_ns(), source) for name in STAR_TABLES]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(f"{warehouse_dir}/{MANIFEST}")
    return read_manifest(spark, warehouse_dir)


def _latest_run(spark: SparkSession, warehouse_dir: str) -> list[Row]:
    """The manifest rows of the latest complete publish, in table order; raises ``WarehouseNotReady`` without one."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{warehouse_dir}/{MANIFEST}")
        complete = (manifest.groupBy("run_id").agg(F.max("published_ns").alias("at"), F.collect_list(F.struct("*")).alias("rows"))
                    .where(F.array_size(F.array_distinct("rows.table_name")) == len(STAR_TABLES)))
        latest = complete.orderBy(F.desc("at")).select("rows").first()
    except AnalysisException as err:
        raise WarehouseNotReady(f"no manifest in {warehouse_dir}") from err
    if latest is None:
        raise WarehouseNotReady(f"manifest in {warehouse_dir} is incomplete")
    return sorted(latest["rows"], key=lambda r: STAR_TABLES.index(r["table_name"]))


def read_manifest(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """(table_name, row_count) of the latest complete publish; raises ``WarehouseNotReady`` without one."""
    rows = [(r["table_name"], r["row_count"]) for r in _latest_run(spark, warehouse_dir)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def manifest_source(spark: SparkSession, warehouse_dir: str) -> str | None:
    """The source fingerprint the complete warehouse was built from, or None."""
    try:
        return _latest_run(spark, warehouse_dir)[0]["source"]
    except WarehouseNotReady:
        return None


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The star tables of the latest complete publish, by name."""
    return {r["table_name"]: spark.read.parquet(f"{warehouse_dir}/{r['run_id']}/{r['table_name']}")
            for r in _latest_run(spark, warehouse_dir)}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Temporary views under the table names and under their report labels (DIM_FECHA, ...)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        if name in TABLE_LABELS:
            df.createOrReplaceTempView(TABLE_LABELS[name])


def query_warehouse(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Answer caller-supplied SQL over the stored star tables."""
    register_views(open_warehouse(spark, warehouse_dir))
    return spark.sql(sql)
