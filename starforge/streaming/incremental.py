"""Run-by-run refresh of the star as landing files arrive, resumable after a stop.

State kept beside the published tables in the warehouse folder:

* ``_lines/run_id=<id>`` - the enriched lines each run added, numbered in source order, without regions;
* ``_deciding/run_id=<id>`` - those that decide what the dimensions hold;
* ``_files/run_id=<id>`` - where the lines of each landed file begin among them, and how many there are;
* ``_runs`` - the commit log: one row per successful run with the last ``landed_at`` it
  handled, appended only after that run's tables were written.

A run takes the landing rows with ``landed_at`` after the last committed mark and up to a
cut-off (rows with equal ``landed_at`` always travel together) and stores their lines. The
dimensions come from the deciding lines of all committed runs and its own. Fact keys are dense
and follow source order, so a late file moves those after it: old lines are neither parsed,
sorted nor aggregated again, but shifted file by file while the fact is written. Then the run
publishes the tables (manifest last) and commits. Lines of a run that stopped before committing are
ignored by every later run, so a restart neither skips nor repeats rows; a rerun with
nothing new changes nothing, unless the country -> region table has changed: then the star is
built again with it. After the last run the tables equal a full rebuild.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, StarConfig
from starforge.operators.keys import sequence_rows, total_before
from starforge.operators.lookup import lookup
from starforge.plans.dimensions import deciding_lines
from starforge.plans.enrich import region_table
from starforge.plans.star import LINE_KEY, build_star_from_enriched, numbered_lines
from starforge.sources import warehouse

RUNS_SCHEMA = "run_id string, from_mark timestamp_ntz, to_mark timestamp_ntz, lines bigint"


def committed_runs(spark: SparkSession, warehouse_dir: str) -> list:
    """The commit log, oldest first (empty before the first run)."""
    try:
        rows = spark.read.schema(RUNS_SCHEMA).json(f"{warehouse_dir}/_runs").collect()
    except AnalysisException:
        return []
    return sorted(rows, key=lambda r: r["to_mark"])


def last_mark(spark: SparkSession, warehouse_dir: str) -> dt.datetime | None:
    runs = committed_runs(spark, warehouse_dir)
    return runs[-1]["to_mark"] if runs else None


def wallclock_literal(value: dt.datetime):
    """A zone-free timestamp literal (through text, so no session time zone applies)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def mapping_source(regions: DataFrame, config: StarConfig) -> str:
    """What a refreshed star's manifest names as its source: the region mapping that it was built with."""
    row = regions.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("country", "region")).alias("h")).first()
    return f"incremental:{row['n']}|{row['h']}|{config.default_region}"


def store_lines(batch: DataFrame, warehouse_dir: str, run_id: str, config: StarConfig) -> None:
    """Store the lines of one run with what later runs need to know of them."""
    lines = numbered_lines(batch, config)[0].df
    files = lines.groupBy("src_file").agg((F.min(LINE_KEY) - 1).alias("ahead"), F.count(F.lit(1)).alias("lines"))
    with ThreadPoolExecutor(max_workers=3) as pool:
        writes = [pool.submit(df.write.parquet, f"{warehouse_dir}/{name}/run_id={run_id}")
                  for name, df in (("_lines", lines), ("_deciding", deciding_lines(lines, LINE_KEY)), ("_files", files))]
        for write in writes:
            write.result()


def in_source_order(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of several runs with ``LINE_KEY`` = 1..N over all of them.

    A file that came in one run keeps the order of its lines, and all of them shift by the same number.
    Only files whose lines came in several runs are sorted again.
    """
    totals = files.groupBy("src_file").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("runs"))
    totals = total_before(totals, ["src_file"], "lines", "before", label="line_files")
    shifts = files.join(totals.where("runs = 1").select("src_file", "before"), "src_file").select(
        "run_id", "src_file", (F.col("before") - F.col("ahead")).alias("shift"))
    shifted = (lookup(lines, shifts, ["run_id", "src_file"], how="inner")
               .withColumn(LINE_KEY, F.col(LINE_KEY) + F.col("shift")).drop("shift", "run_id"))
    split = totals.where("runs > 1").drop("runs")
    if split.isEmpty():
        return shifted
    split = total_before(split, ["src_file"], "lines", "split_before", label="split_files").drop("lines")
    merged = sequence_rows(lookup(lines, split, "src_file", how="inner"), ["src_file", "src_line", "run_id", LINE_KEY], "place",
                           label="split_lines").df
    merged = merged.withColumn(LINE_KEY, F.col("place") - F.col("split_before") + F.col("before"))
    return shifted.unionByName(merged.select(*shifted.columns))


def refresh_star(spark: SparkSession, landing: DataFrame, regions: DataFrame | None, warehouse_dir: str,
                 cutoff: dt.datetime | None = None, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """One refresh run up to ``cutoff`` (inclusive; None takes everything landed).

    Returns the manifest of the published star.
    """
    mark = last_mark(spark, warehouse_dir)
    window = F.lit(True)
    if mark is not None:
        window = window & (F.col("landed_at") > wallclock_literal(mark))
    if cutoff is not None:
        window = window & (F.col("landed_at") <= wallclock_literal(cutoff))
    batch = landing.where(window)
    stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("to_mark")).collect()[0]
    keep = [r["run_id"] for r in committed_runs(spark, warehouse_dir)]
    mapping = region_table(spark, regions, config)
    source = mapping_source(mapping, config)
    if stats["n"] == 0 and (not keep or warehouse.manifest_source(spark, warehouse_dir) == source):
        return warehouse.read_manifest(spark, warehouse_dir)

    run_id = uuid.uuid4().hex
    if stats["n"]:
        store_lines(batch, warehouse_dir, run_id, config)
        keep.append(run_id)
    lines, deciding, files = (spark.read.parquet(f"{warehouse_dir}/{name}").where(F.col("run_id").isin(keep))
                              for name in ("_lines", "_deciding", "_files"))
    total = files.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("n")).first()["n"]
    star = build_star_from_enriched(in_source_order(lines, files), mapping, config, line_key=LINE_KEY, lines=total, deciding=deciding)
    manifest = warehouse.publish_tables(star.tables(), warehouse_dir, source)
    if not stats["n"]:
        return manifest
    commit = spark.createDataFrame([(run_id, mark, stats["to_mark"], int(stats["n"]))], RUNS_SCHEMA)
    commit.coalesce(1).write.mode("append").json(f"{warehouse_dir}/_runs")
    return manifest


def refresh_until_current(spark: SparkSession, landing: DataFrame, regions: DataFrame | None, warehouse_dir: str,
                          runs: int = 3, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Catch up with everything landed in ``runs`` steps of about equal row counts."""
    qs = [i / runs for i in range(1, runs)]
    marks = landing.agg(F.percentile_approx("landed_at", qs, 10000).alias("m")).collect()[0]["m"] if qs else []
    cutoffs = sorted(set(marks or [])) + [None]
    manifest = None
    for cutoff in cutoffs:
        manifest = refresh_star(spark, landing, regions, warehouse_dir, cutoff, config)
    return manifest
