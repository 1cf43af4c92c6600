"""Job entry points: each takes a Spark session and a source folder and returns a DataFrame.

A source folder holds the landing tables as Parquet (``invoice_lines``, ``country_regions``,
``landing_files``, ``workbook_files``). Reports read the star published for that folder;
``published_star`` rebuilds and republishes it only when the landing inputs changed since
the last complete publish, so a run of many reports pays for one build.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, StarConfig
from starforge.plans import behaviour, history, lines, products, quality, reports, staging
from starforge.plans.enrich import enrich_lines as _enrich_lines
from starforge.plans.enrich import derive_lines, region_table
from starforge.plans.star import build_star
from starforge.plans.tables import StarTables
from starforge.session import default_warehouse, spread
from starforge.sources import extract, landing_files, warehouse
from starforge.sources.csv_files import csv_file_headers, csv_file_records
from starforge.sources.landing_table import read_country_regions, read_invoice_lines, table_path
from starforge.sources.workbooks import workbook_file_headers, workbook_file_records
from starforge.sources.workbooks import workbook_sheets as _workbook_sheets
from starforge.streaming.arrivals import Arrivals, star_as_of, store_arrivals
from starforge.streaming.incremental import refresh_until_current
from starforge.streaming.upsert import upsert_until_current


def landing(spark: SparkSession, source_dir: str, *, spread_small: bool = True) -> DataFrame:
    """The landing invoice lines, spread over all cores when the table has few splits
    (the star build range-partitions them itself, so it reads them as they are)."""
    lines = read_invoice_lines(spark, table_path(source_dir, "invoice_lines"))
    return spread(lines, "src_file", "src_line") if spread_small else lines


def source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The file of each landing line, read without the rest of it."""
    return landing(spark, source_dir, spread_small=False).select("src_file")


def regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_country_regions(spark, table_path(source_dir, "country_regions"))


def source_fingerprint(spark: SparkSession, source_dir: str, config: StarConfig = DEFAULT_CONFIG) -> str:
    """Identity of what a star is built from: a hash over every input file's path, size and time, and one of the configuration.

    Only file listings are read (the binary content column is pruned), and the hash is one
    aggregate value, however many files there are.
    """
    paths = [table_path(source_dir, "invoice_lines"), table_path(source_dir, "country_regions")]
    listing = spark.read.format("binaryFile").load(paths)
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
    ).collect()[0]
    return f"{source_dir.rstrip('/')}|{row['n']}|{row['h']}|{hashlib.sha1(repr(config).encode('utf-8')).hexdigest()[:12]}"


def publish(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
            config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the star from the folder's landing tables and publish it; returns the manifest."""
    return _build_and_publish(spark, source_dir, warehouse_dir, config)[0]


def _build_and_publish(spark: SparkSession, source_dir: str, warehouse_dir: str | None,
                       config: StarConfig) -> tuple[DataFrame, dict[str, int]]:
    target = warehouse_dir or default_warehouse(spark, source_dir)
    _OPENED.pop((spark.sparkContext.applicationId, target), None)
    star = build_star(landing(spark, source_dir, spread_small=False), regions(spark, source_dir), config)
    manifest = warehouse.publish_tables(star.tables(), target, source_fingerprint(spark, source_dir, config))
    return manifest, star.line_counts


# Stars already opened in this application, by warehouse folder: (source fingerprint, tables).
_OPENED: dict[tuple[str, str], tuple[str, StarTables]] = {}


def published_star(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                   config: StarConfig = DEFAULT_CONFIG) -> StarTables:
    """The stored star for ``source_dir``, (re)built first if missing or out of date."""
    target = warehouse_dir or default_warehouse(spark, source_dir)
    fingerprint = source_fingerprint(spark, source_dir, config)
    key = (spark.sparkContext.applicationId, target)
    if key in _OPENED and _OPENED[key][0] == fingerprint:
        return _OPENED[key][1]
    if warehouse.manifest_source(spark, target) != fingerprint:
        publish(spark, source_dir, target, config)
    star = _open(spark, target)
    _OPENED[key] = (fingerprint, star)
    return star


def _open(spark: SparkSession, target: str) -> StarTables:
    manifest = warehouse.read_manifest(spark, target).collect()
    return StarTables(warehouse.open_warehouse(spark, target), {r["table_name"]: r["row_count"] for r in manifest})


# ---- the full refresh -------------------------------------------------------------------

def build_sales_star(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                     config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Full refresh: landing lines to a published star, then the validation suite on the
    stored tables; returns the manifest (table_name, row_count). The suite's outcomes, the
    run's counters and the quarantined undated rows are stored beside the tables."""
    target = warehouse_dir or default_warehouse(spark, source_dir)
    manifest, line_counts = _build_and_publish(spark, source_dir, target, config)
    stored = _open(spark, target)
    outcomes, results = quality.run_suite(spark, stored)
    side_tables = {
        "_validation": lambda: outcomes,
        "_validation_results": lambda: results,
        "_run_metrics": lambda: quality.observed_run_metrics(spark, line_counts, stored),
        "_undated": lambda: staging.undated_lines(landing(spark, source_dir, spread_small=False), config),
    }
    # Independent writes beside the published tables, submitted as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(side_tables)) as pool:
        done = [pool.submit(lambda n=name, b=build: warehouse.write_table(b(), f"{target}/{n}"))
                for name, build in side_tables.items()]
        for job in done:
            job.result()
    return manifest


def publish_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four dimensions and the fact, replacing earlier ones; returns the manifest."""
    return publish(spark, source_dir)


def validation_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven post-load checks, run in order on the stored star."""
    return quality.run_checks(spark, published_star(spark, source_dir))


def validation_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The result tables of the seven checks, cell by cell, stored with the suite's outcomes beside the star."""
    star, target = published_star(spark, source_dir), default_warehouse(spark, source_dir)
    outcomes, results = quality.run_suite(spark, star)
    warehouse.write_table(outcomes, f"{target}/_validation")
    warehouse.write_table(results, f"{target}/_validation_results")
    return spark.read.schema(quality.RESULTS_SCHEMA).parquet(f"{target}/_validation_results")


HISTORY_SCHEMA = ("run_date date, stage string, metric string, value bigint, status string, "
                  "min_invoice_ts timestamp, max_invoice_ts timestamp")


def refresh_as_of(spark: SparkSession, lines: DataFrame, region_rows: DataFrame, run_date: dt.date, target: str,
                  config: StarConfig = DEFAULT_CONFIG) -> None:
    """A full refresh from the lines that landed before ``run_date``, noted in the history beside the star.

    The history has a partition for each run date, so repeating a run replaces its rows and no others.
    """
    landed = lines.where(F.col("landed_at") < F.lit(run_date).cast("timestamp_ntz")).withColumn("run_id", F.lit(run_date))
    _note_refresh(spark, store_arrivals(landed, config), region_rows, run_date, target, config)


def _note_refresh(spark: SparkSession, arrivals: Arrivals, region_rows: DataFrame, run_date: dt.date, target: str,
                  config: StarConfig) -> None:
    """Publish the star as of ``run_date``, check it, and write its part of the history."""
    star, staged = star_as_of(arrivals, run_date, region_table(spark, region_rows, config), config)
    warehouse.publish_tables(star.tables(), target, f"landed before {run_date}")
    stored = _open(spark, target)
    metrics = quality.observed_run_metrics(spark, star.line_counts, stored).withColumn("status", F.lit(None).cast("string"))
    checks = quality.run_checks(spark, stored).select(F.lit("validation").alias("stage"), F.col("check_name").alias("metric"),
                                                      F.col("row_count").alias("value"), "status")
    rows = metrics.unionByName(checks).crossJoin(F.broadcast(staged)).withColumn("run_date", F.lit(run_date))
    (rows.coalesce(1).write.partitionBy("run_date").mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(f"{target}/_validation_history"))


def validation_history(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                       config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """One full refresh per calendar quarter in which lines landed, and the counters and outcomes of them all.

    The lines are parsed and sorted once for all refreshes.
    """
    target = warehouse_dir or default_warehouse(spark, source_dir.rstrip("/") + "#quarters")
    lines, region_rows = landing(spark, source_dir, spread_small=False), regions(spark, source_dir)
    arrivals = store_arrivals(lines.withColumn("run_id", F.add_months(F.trunc("landed_at", "quarter"), 3)), config)
    for run_date in sorted(arrivals.landed):
        _note_refresh(spark, arrivals, region_rows, run_date, target, config)
    if not arrivals.landed:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    names = [field.split()[0] for field in HISTORY_SCHEMA.split(", ")]
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{target}/_validation_history").select(*names)


def run_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.run_metrics(landing(spark, source_dir), published_star(spark, source_dir))


def query_warehouse(spark: SparkSession, source_dir: str, sql: str | None = None) -> DataFrame:
    """Caller SQL over the stored star (by default, the fact joined to its dimensions)."""
    published_star(spark, source_dir)
    statement = sql or (
        "SELECT f.sale_key, f.invoice_no, d.sale_date, t.day_part, p.stock_code, c.customer_id, c.region, "
        "f.quantity, f.unit_price, f.gross_amount, f.is_cancelled FROM fact_sales f "
        "JOIN dim_date d ON f.date_key = d.date_key JOIN dim_time t ON f.time_key = t.time_key "
        "LEFT JOIN dim_product p ON f.product_key = p.product_key "
        "JOIN dim_customer c ON f.customer_key = c.customer_key"
    )
    return warehouse.query_warehouse(spark, default_warehouse(spark, source_dir), statement)


# ---- landing, staging and enrichment ----------------------------------------------------

def stage_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_lines(landing(spark, source_dir))


def enrich_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _enrich_lines(landing(spark, source_dir), regions(spark, source_dir))


def undated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantined landing rows, stored beside the star's tables."""
    target = default_warehouse(spark, source_dir)
    warehouse.write_table(staging.undated_lines(landing(spark, source_dir)), f"{target}/_undated")
    return spark.read.parquet(f"{target}/_undated")


def staged_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.staged_date_range(landing(spark, source_dir))


def parse_invoice_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.parse_invoice_dates(landing(spark, source_dir))


def parse_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.parse_quantities(landing(spark, source_dir))


def parse_unit_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.parse_unit_prices(landing(spark, source_dir))


def parse_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.parse_customer_ids(landing(spark, source_dir))


def landing_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.landing_null_profile(landing(spark, source_dir))


def landing_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.landing_file_summary(landing(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.late_arrivals(landing(spark, source_dir))


def landing_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.landing_repeats(landing(spark, source_dir))


def country_region_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.country_region_lookup(staging.stage_lines(landing(spark, source_dir)),
                                       region_table(spark, regions(spark, source_dir)))


def invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.invoice_totals(derive_lines(landing(spark, source_dir)))


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.approx_monthly_active_customers(derive_lines(landing(spark, source_dir)))


def customers_with_several_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    star = published_star(spark, source_dir)
    return lines.customers_with_several_countries(enrich_lines(spark, source_dir), star["dim_customer"])


def products_without_description(spark: SparkSession, source_dir: str) -> DataFrame:
    star = published_star(spark, source_dir)
    return lines.products_without_description(stage_lines(spark, source_dir), star["dim_product"], files=source_files(spark, source_dir))


# ---- dimensions and fact, as stored ------------------------------------------------------

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_star(spark, source_dir)["dim_date"]


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_star(spark, source_dir)["dim_time"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_star(spark, source_dir)["dim_product"]


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_star(spark, source_dir)["dim_customer"]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return published_star(spark, source_dir)["fact_sales"]


# ---- checks -----------------------------------------------------------------------------

def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_counts(published_star(spark, source_dir))


def null_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_foreign_keys(published_star(spark, source_dir))


def measure_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.measure_consistency(published_star(spark, source_dir))


def measure_consistency_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.measure_consistency_all(published_star(spark, source_dir))


def orphan_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_foreign_keys(published_star(spark, source_dir))


def dimension_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dimension_key_check(published_star(spark, source_dir))


def fact_matches_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.fact_matches_staged(landing(spark, source_dir), published_star(spark, source_dir))


def report_totals_agree(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.report_totals_agree(published_star(spark, source_dir))


def null_amount_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.null_amount_lines(published_star(spark, source_dir))


def nonpositive_price_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.nonpositive_price_lines(published_star(spark, source_dir))


# ---- reports ----------------------------------------------------------------------------

def cancellation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cancellation_summary(published_star(spark, source_dir))


def sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_region(published_star(spark, source_dir))


def sales_by_day_part(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_day_part(published_star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products(published_star(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales(published_star(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_sales(published_star(spark, source_dir))


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_weekday(published_star(spark, source_dir))


def sales_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_hour(published_star(spark, source_dir))


def region_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_monthly_revenue(published_star(spark, source_dir))


def iso_week_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.iso_week_sales(published_star(spark, source_dir))


def sales_by_weekday_day_part(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_weekday_day_part(published_star(spark, source_dir))


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_summary(published_star(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(published_star(spark, source_dir))


def product_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_cancellations(published_star(spark, source_dir))


def customer_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_type_summary(published_star(spark, source_dir))


def top_products_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_quantity(published_star(spark, source_dir))


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_country(published_star(spark, source_dir))


def top_products_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_per_region(published_star(spark, source_dir))


# ---- customers and products over time -----------------------------------------------------

def match_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    return behaviour.match_cancellations(published_star(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return behaviour.products_bought_together(published_star(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return behaviour.cohort_retention(published_star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return behaviour.customer_segments(published_star(spark, source_dir))


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.dim_customer_history(derive_lines(landing(spark, source_dir)), region_table(spark, regions(spark, source_dir))).df


def customer_country_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_country_history(derive_lines(landing(spark, source_dir)), region_table(spark, regions(spark, source_dir)))


def product_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master catalogue, stored beside the star's tables."""
    star, target = published_star(spark, source_dir), default_warehouse(spark, source_dir)
    catalog = products.product_catalog(stage_lines(spark, source_dir), star, files=source_files(spark, source_dir))
    warehouse.write_table(catalog, f"{target}/_product_catalog")
    return spark.read.parquet(f"{target}/_product_catalog")


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.revenue_change_drivers(published_star(spark, source_dir))


def unusual_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.unusual_lines(published_star(spark, source_dir))


def weekly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.weekly_demand_forecast(published_star(spark, source_dir))


# ---- landed files -----------------------------------------------------------------------

BINARY_FILES_SCHEMA = "path string, modificationTime timestamp_ntz, length bigint, content binary"


def csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed CSV exports, one row per file, spread so that files are parsed in parallel."""
    return spread(spark.read.schema(BINARY_FILES_SCHEMA).parquet(table_path(source_dir, "landing_files")), "path")


def workbook_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed workbooks, one row per file, spread so that files are decoded in parallel."""
    return spread(spark.read.schema(BINARY_FILES_SCHEMA).parquet(table_path(source_dir, "workbook_files")), "path")


def load_landing_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.load_landing_csv(csv_files(spark, source_dir))


def load_landing_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.load_landing_workbooks(workbook_files(spark, source_dir))


def extract_landing(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Landing rows from the workbooks, else from the CSV exports; fails, writing nothing, without files.

    The rows are stored as a text table, with a one-row report of what was read, and returned from there.
    """
    target = warehouse_dir or default_warehouse(spark, source_dir.rstrip("/") + "#files")
    books, exports = workbook_files(spark, source_dir), csv_files(spark, source_dir)
    written = warehouse.write_table(extract.extract_landing(books, exports), f"{target}/_landing")
    headers = workbook_file_headers(books) if books.limit(1).count() > 0 else csv_file_headers(exports)
    warehouse.write_table(extract.extract_report(spark, headers, written), f"{target}/_extract")
    return spark.read.parquet(f"{target}/_landing")


def landing_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_files.header_fields(csv_file_headers(csv_files(spark, source_dir)))


def check_landing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed file's header against the required columns, reading headers only."""
    csv = landing_files.column_check(csv_file_headers(csv_files(spark, source_dir)))
    books = landing_files.column_check(workbook_file_headers(workbook_files(spark, source_dir)))
    return csv.unionByName(books)


def source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The columns that landed exports and workbooks deliver, so that added, renamed or emptied ones show."""
    exports = landing_files.column_profile(csv_file_records(csv_files(spark, source_dir)), "csv")
    return exports.unionByName(landing_files.column_profile(workbook_file_records(workbook_files(spark, source_dir)), "workbook"))


def workbook_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _workbook_sheets(workbook_files(spark, source_dir))


def build_sales_star_from_files(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                                config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """The full job from landed files: workbooks (else CSV exports) to a published star and
    its validation results; returns the manifest. Fails, writing nothing, without files."""
    target = warehouse_dir or default_warehouse(spark, source_dir.rstrip("/") + "#files")
    stored_rows = extract_landing(spark, source_dir, target)
    star = build_star(landing_files.as_invoice_lines(stored_rows), regions(spark, source_dir), config)
    manifest = warehouse.publish_tables(star.tables(), target, "files:" + source_dir)
    stored = warehouse.open_warehouse(spark, target)
    counts = {r["table_name"]: r["row_count"] for r in manifest.collect()}
    warehouse.write_table(quality.run_checks(spark, StarTables(stored, counts)), f"{target}/_validation")
    return manifest


# ---- incremental refresh ----------------------------------------------------------------

def incremental_star_refresh(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                             runs: int = 3, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the incrementally refreshed star up to date with everything landed, in ``runs``
    runs (resuming from the last committed run); returns the final manifest."""
    target = warehouse_dir or default_warehouse(spark, source_dir.rstrip("/") + "#incremental")
    return refresh_until_current(spark, landing(spark, source_dir), regions(spark, source_dir), target, runs, config)


def upsert_sales_star(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                      config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """The fact of a star in which a landing row that comes again replaces its earlier copy."""
    target = warehouse_dir or default_warehouse(spark, source_dir.rstrip("/") + "#upserts")
    upsert_until_current(spark, landing(spark, source_dir, spread_small=False), regions(spark, source_dir), target, config=config)
    return warehouse.open_warehouse(spark, target)["fact_sales"]
