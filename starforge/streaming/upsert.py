"""Refresh of the star by upsert: a landing row that comes again replaces its earlier copy.

``src_file`` and ``src_line`` identify a landing row. Kept beside the published tables are:

* ``_lines/<run id>`` - the parsed rows that a run brought, undated ones included;
* ``_runs`` - each run with the one it built on.

The manifest is written last and names its latest run. That run and those behind it make up the stored
rows; what a stopped run left is ignored, so it can simply be started again. Of a row's copies the one that
landed last counts, so runs may overlap and come in any number. Rows stored already are not stored again,
and a run that brings nothing else leaves the tables as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, StarConfig
from starforge.operators.keys import number_in_partition_order, range_partitions
from starforge.plans.enrich import derive_all_lines, region_table
from starforge.plans.star import LINE_KEY, build_star_from_enriched
from starforge.session import spread
from starforge.sources import warehouse
from starforge.streaming.incremental import mapping_source, wallclock_literal

RUNS_SCHEMA = "run_id string, after string"
ROW = ("src_file", "src_line")
VERSION = (*ROW, "landed_at", "digest")


def stored_runs(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """The runs whose rows the published star holds, latest first."""
    source = warehouse.manifest_source(spark, warehouse_dir)
    if source is None:
        return []
    after = {r["run_id"]: r["after"] for r in spark.read.schema(RUNS_SCHEMA).json(f"{warehouse_dir}/_runs").collect()}
    runs = [source.rsplit("|", 1)[1]]
    while after[runs[-1]]:
        runs.append(after[runs[-1]])
    return runs


def parsed_rows(batch: DataFrame, config: StarConfig) -> DataFrame:
    """The parsed landing rows, undated ones included, each with a digest of its values."""
    rows = derive_all_lines(spread(batch, *ROW), config, keep=("landed_at",)).drop("_id_missing")
    return rows.withColumn("digest", F.xxhash64(*[c for c in rows.columns if c not in VERSION]))


def new_rows(batch: DataFrame, stored: DataFrame | None, config: StarConfig) -> DataFrame:
    """The parsed rows of ``batch`` that are not among the ``stored`` versions.

    A version includes its time of arrival, so only rows from the time that both cover are compared with each other.
    """
    if stored is None:
        return parsed_rows(batch, config)
    ends = [F.min("landed_at").alias("first"), F.max("landed_at").alias("last")]
    here, there = batch.agg(*ends).first(), stored.agg(*ends).first()
    if None in (*here, *there) or here["first"] > there["last"] or there["first"] > here["last"]:
        return parsed_rows(batch, config)
    common = F.col("landed_at").between(wallclock_literal(max(here["first"], there["first"])), wallclock_literal(min(here["last"], there["last"])))
    compared = parsed_rows(batch.where(common), config).join(stored.where(common), list(VERSION), "left_anti")
    return parsed_rows(batch.where(~F.coalesce(common, F.lit(False))), config).unionByName(compared)


def latest_rows(lines: DataFrame) -> DataFrame:
    """The copy of each landing row that landed last, in source order, without those it leaves undated.

    The range partitions that the numbering needs also hold all copies of a row together, so one shuffle does.
    """
    newest = Window.partitionBy(*ROW).orderBy(F.desc("landed_at"), F.desc("digest"))
    return (lines.repartitionByRange(range_partitions(lines), *ROW).withColumn("copy", F.row_number().over(newest))
            .where("copy = 1 AND sale_date IS NOT NULL").sortWithinPartitions(*ROW).drop("copy", "landed_at", "digest"))


def upsert_star(spark: SparkSession, batch: DataFrame, regions: DataFrame | None, warehouse_dir: str,
                config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the rows of ``batch`` into the published star; returns its manifest."""
    runs, run_id = stored_runs(spark, warehouse_dir), uuid.uuid4().hex
    folder = f"{warehouse_dir}/_lines"
    stored = spark.read.parquet(*[f"{folder}/{run}" for run in runs]).select(*VERSION) if runs else None
    brought = warehouse.write_table(new_rows(batch, stored, config), f"{folder}/{run_id}")
    mapping = region_table(spark, regions, config)
    built_with = mapping_source(mapping, config)
    if runs and not brought:
        if warehouse.manifest_source(spark, warehouse_dir) == f"{built_with}|{runs[0]}":
            return warehouse.read_manifest(spark, warehouse_dir)
        run_id = runs[0]
    else:
        link = spark.createDataFrame([(run_id, runs[0] if runs else None)], RUNS_SCHEMA)
        link.coalesce(1).write.mode("append").json(f"{warehouse_dir}/_runs")
        runs = [run_id, *runs]
    lines = latest_rows(spark.read.parquet(*[f"{folder}/{run}" for run in runs]))
    numbered = number_in_partition_order(lines, LINE_KEY, label="upserted_lines")
    star = build_star_from_enriched(numbered.df, mapping, config, line_key=LINE_KEY, lines=numbered.rows)
    return warehouse.publish_tables(star.tables(), warehouse_dir, f"{built_with}|{run_id}")


def upsert_until_current(spark: SparkSession, landing: DataFrame, regions: DataFrame | None, warehouse_dir: str,
                         runs: int = 2, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Catch up with everything landed in ``runs`` steps by arrival; returns the last manifest.

    Each step starts with the rows that arrived last in the step before, in case more of them came in later.
    """
    shares = [i / runs for i in range(1, runs)]
    marks = landing.agg(F.percentile_approx("landed_at", shares, 10000).alias("m")).first()["m"] if shares else []
    cuts, manifest = [None, *sorted(set(marks or [])), None], None
    for start, end in zip(cuts, cuts[1:]):
        arrived = F.lit(True)
        if start is not None:
            arrived = arrived & (F.col("landed_at") >= wallclock_literal(start))
        if end is not None:
            arrived = arrived & (F.col("landed_at") <= wallclock_literal(end))
        manifest = upsert_star(spark, landing.where(arrived), regions, warehouse_dir, config)
    return manifest
