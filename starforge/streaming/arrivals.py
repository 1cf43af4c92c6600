"""The stars of several run dates, each over all lines landed before it, from lines parsed and sorted once.

A line belongs to the first run that takes it (``run_id``). Lines are stored numbered in source order within their
run, so each star only shifts the numbers of the files that it holds, as the incremental refresh does.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, StarConfig
from starforge.plans.dimensions import deciding_lines
from starforge.plans.star import LINE_KEY, Star, build_star_from_enriched, numbered_lines
from starforge.session import materialize
from starforge.streaming.incremental import in_source_order


@dataclass
class Arrivals:
    """The stored lines, those that decide the dimensions, the files they came in, and the landing rows of each run."""

    lines: DataFrame
    deciding: DataFrame
    files: DataFrame
    landed: dict[dt.date, int]


def store_arrivals(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> Arrivals:
    """Parse and store landing rows whose ``run_id`` is the date of the first run that takes them."""
    landed = {row["run_id"]: row["count"] for row in landing.groupBy("run_id").count().collect()}  # one row per run
    lines = numbered_lines(landing, config, by=("run_id",))[0].df
    files = lines.groupBy("run_id", "src_file").agg(
        (F.min(LINE_KEY) - 1).alias("ahead"), F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_cancelled") == 1).alias("cancelled"),
        F.count_if("_id_missing").alias("filled"), F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"))
    lines = lines.drop("_id_missing")
    with ThreadPoolExecutor(max_workers=2) as pool:
        deciding = pool.submit(materialize, deciding_lines(lines, LINE_KEY, ("run_id",)), "deciding_lines")
        files = pool.submit(materialize, files, "line_files")
        return Arrivals(lines, deciding.result(), files.result(), landed)


def star_as_of(arrivals: Arrivals, run_date: dt.date, regions: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> tuple[Star, DataFrame]:
    """The star over the lines of all runs up to ``run_date``, and a row with their first and last invoice time."""
    taken = F.col("run_id") <= F.lit(run_date)
    files = arrivals.files.where(taken)
    counts = files.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("lines", "cancelled", "filled")],
                       F.min("first_ts").alias("min_invoice_ts"), F.max("last_ts").alias("max_invoice_ts"))
    found = counts.first()
    star = build_star_from_enriched(in_source_order(arrivals.lines.where(taken), files.select("run_id", "src_file", "ahead", "lines")),
                                    regions, config, line_key=LINE_KEY, lines=found["lines"], deciding=arrivals.deciding.where(taken))
    landed = sum(rows for run, rows in arrivals.landed.items() if run <= run_date)
    star.line_counts = {"landing_rows": landed, "undated_lines": landed - found["lines"], "staged_lines": found["lines"],
                        "cancelled_lines": found["cancelled"], "customer_ids_filled": found["filled"]}
    return star, counts.select("min_invoice_ts", "max_invoice_ts")
