"""Publishing, reader refusal, incremental runs with a stop, and the streaming jobs."""

import datetime as dt
import os

import golden
import pytest
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, STAR_TABLES
from starforge.plans import quality
from starforge.plans.star import build_star
from starforge.plans.tables import StarTables
from starforge.sources.csv_files import csv_file_records
from starforge.sources.landing_files import as_invoice_lines, landing_rows
from starforge.sources.warehouse import MANIFEST_SCHEMA, WarehouseNotReady, open_warehouse, publish_tables
from starforge.streaming import incremental
from starforge.streaming.csv_landing import read_landing_table, start_csv_landing
from starforge.streaming.daily_sales import read_daily_sales, start_daily_sales

FILES_SCHEMA = "path string, modificationTime timestamp_ntz, length bigint, content binary"


@pytest.fixture(scope="module")
def edge_lines(spark):
    files = spark.createDataFrame(
        [("file:/landing/csv/2011-01-04/edge.csv", dt.datetime(2011, 1, 5), len(golden.EDGE_CSV),
          bytearray(golden.EDGE_CSV))], FILES_SCHEMA)
    lines = as_invoice_lines(landing_rows(csv_file_records(files)))
    # Arrival times for the made-up lines: the first six land first, the rest a day later.
    return lines.withColumn("landed_at", F.when(F.col("src_line") <= 6, F.lit("2011-01-04 09:00:00"))
                            .otherwise(F.lit("2011-01-05 09:00:00")).cast("timestamp_ntz"))


def _tables(spark, folder):
    stored = open_warehouse(spark, folder)
    return {n: sorted(tuple(r) for r in stored[n].collect()) for n in STAR_TABLES}


def test_reader_refuses_missing_or_incomplete_manifest(spark, scratch, edge_lines):
    with pytest.raises(WarehouseNotReady):
        open_warehouse(spark, scratch + "/nothing")
    spark.createDataFrame([("dim_date", 4, "r", 1, "")], MANIFEST_SCHEMA).write.json(scratch + "/wh/_manifest")
    with pytest.raises(WarehouseNotReady):
        open_warehouse(spark, scratch + "/wh")


def test_an_open_star_survives_a_new_and_a_stopped_publish(spark, scratch, edge_lines):
    tables = build_star(edge_lines).tables()
    publish_tables(tables, scratch + "/wh")
    opened = open_warehouse(spark, scratch + "/wh")["fact_sales"]
    before = sorted(map(tuple, opened.collect()))
    publish_tables(tables | {"fact_sales": tables["fact_sales"].limit(1)}, scratch + "/wh")
    assert sorted(map(tuple, opened.collect())) == before
    broken = tables["fact_sales"].withColumn("quantity", F.raise_error(F.lit("made-up failure")).cast("decimal(12,3)"))
    with pytest.raises(Exception, match="made-up failure"):
        publish_tables(tables | {"fact_sales": broken}, scratch + "/wh")
    assert open_warehouse(spark, scratch + "/wh")["fact_sales"].count() == 1


def test_validation_suite_reports_a_failing_check_and_goes_on(spark, edge_lines):
    star = build_star(edge_lines)
    tables = StarTables(star.tables(), star.counts())

    def broken(_):
        raise ValueError("made-up failure")

    checks = (quality.VALIDATION_CHECKS[0], ("broken", broken), quality.VALIDATION_CHECKS[1])
    rows = [tuple(r) for r in quality.run_checks(spark, tables, checks).collect()]
    assert rows == [("table_counts", "ok", 5, None), ("broken", "error", None, "made-up failure"),
                    ("null_foreign_keys", "ok", 1, None)]


def test_incremental_runs_with_a_stop_equal_a_full_build(spark, scratch, edge_lines):
    full = scratch + "/full"
    publish_tables(build_star(edge_lines).tables(), full)
    inc = scratch + "/inc"
    first_cut = dt.datetime(2011, 1, 4, 12, 0)
    incremental.refresh_star(spark, edge_lines, None, inc, first_cut)
    assert [r.lines for r in incremental.committed_runs(spark, inc)] == [6]
    # A run that stopped after writing its lines but before committing leaves no trace.
    stale = edge_lines.where(F.col("landed_at") > F.lit("2011-01-04 12:00:00").cast("timestamp_ntz"))
    incremental.store_lines(stale, inc, "stopped", DEFAULT_CONFIG)
    incremental.refresh_star(spark, edge_lines, None, inc)
    assert _tables(spark, inc) == _tables(spark, full)
    before = _tables(spark, inc)
    incremental.refresh_star(spark, edge_lines, None, inc)
    assert _tables(spark, inc) == before
    assert len(incremental.committed_runs(spark, inc)) == 2
    # A changed mapping reaches customers whose lines were stored by earlier runs.
    moved = spark.createDataFrame([("United Kingdom", "Islands"), ("France", "Mainland")], "country string, region string")
    incremental.refresh_star(spark, edge_lines, moved, inc)
    publish_tables(build_star(edge_lines, moved).tables(), full)
    assert _tables(spark, inc) == _tables(spark, full) != before
    assert len(incremental.committed_runs(spark, inc)) == 2


def test_late_files_shift_the_keys_of_stored_lines(spark, scratch):
    """Made-up files that arrive out of order, one of them in three parts; a hot product and customer."""
    rows = []
    for f in range(9):
        for line in range(1, 41):
            day = (f * 5) % 9 if f != 4 else line % 3 * 4
            rows.append((f"landing/f{f}.csv", line, dt.datetime(2023, 1, 1 + day), f"{f}-{line}", f"P{line % 7 if line % 3 else 0}", f"text {f} {line}",
                         "2", f"1/{1 + (f + line) % 28}/2023 {line % 24}:00" if line % 10 else "no date", "1.50", str(100 + line % 4 * f), f"Country {f}"))
    lines = spark.createDataFrame(rows, "src_file string, src_line long, landed_at timestamp_ntz, InvoiceNo string, StockCode string, "
                                        "Description string, Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string")
    for day in (2, 5, None):
        incremental.refresh_star(spark, lines, None, scratch + "/shifted", day and dt.datetime(2023, 1, day))
    publish_tables(build_star(lines).tables(), scratch + "/rebuilt")
    assert _tables(spark, scratch + "/shifted") == _tables(spark, scratch + "/rebuilt")
    assert len(incremental.committed_runs(spark, scratch + "/shifted")) == 3


def test_daily_sales_stream_survives_restarts(spark, scratch, edge_lines):
    landing = scratch + "/landing"
    table, checkpoint = scratch + "/daily", scratch + "/ckpt"
    for i, cond in enumerate([F.col("src_line") <= 6, F.col("src_line") > 6]):
        edge_lines.where(cond).write.parquet(f"{landing}/wave_{i}")
        start_daily_sales(spark, f"{landing}/wave_*/*.parquet", table, checkpoint).awaitTermination()
    start_daily_sales(spark, f"{landing}/wave_*/*.parquet", table, checkpoint).awaitTermination()
    got = sorted((r.sale_date.isoformat(), r.line_count, r.cancelled_lines, r.total_amount and float(r.total_amount))
                 for r in read_daily_sales(spark, table).collect())
    assert got == [("2010-12-31", 4, 0, 15.0), ("2011-01-02", 1, 0, 10.0), ("2011-01-03", 4, 1, 40.0),
                   ("2011-01-04", 1, 0, None)]


def test_csv_landing_stream_records_each_file_once(spark, scratch):
    folder = scratch + "/in/csv/2011-01-04"
    os.makedirs(folder)
    table, checkpoint = scratch + "/table", scratch + "/ckpt"
    lines = golden.EDGE_CSV.split(b"\n")
    for i, body in enumerate([lines[:4], [lines[0]] + lines[4:]]):
        with open(f"{folder}/part{i}.csv", "wb") as out:
            out.write(b"\n".join(body))
        start_csv_landing(spark, scratch + "/in/csv/*/*.csv", table, checkpoint).awaitTermination()
    start_csv_landing(spark, scratch + "/in/csv/*/*.csv", table, checkpoint).awaitTermination()
    rows = read_landing_table(spark, table).collect()
    assert len(rows) == 11
    assert sorted((r.path.rsplit("/", 1)[1], r.record_no) for r in rows)[:3] == [
        ("part0.csv", 1), ("part0.csv", 2), ("part0.csv", 3)]
