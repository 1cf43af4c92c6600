"""The golden edge file gives the expected star and reports, from CSV bytes and from a table."""

import datetime as dt
from decimal import Decimal

import golden
import pytest

from starforge.config import STAR_TABLES
from starforge.plans import quality, reports
from starforge.plans.star import build_star
from starforge.plans.tables import StarTables
from starforge.sources.csv_files import csv_file_records
from starforge.sources.landing_files import as_invoice_lines, landing_rows
from starforge.sources.warehouse import open_warehouse, publish_tables

FILES_SCHEMA = "path string, modificationTime timestamp_ntz, length bigint, content binary"


def _norm(rows):
    out = []
    for row in rows:
        out.append(tuple(float(v) if isinstance(v, Decimal) else v for v in row))
    return out


@pytest.fixture(scope="module")
def edge_files(spark):
    return spark.createDataFrame(
        [("file:/landing/csv/2011-01-04/edge.csv", dt.datetime(2011, 1, 5), len(golden.EDGE_CSV),
          bytearray(golden.EDGE_CSV))], FILES_SCHEMA)


@pytest.fixture(scope="module")
def star(spark, edge_files):
    lines = as_invoice_lines(landing_rows(csv_file_records(edge_files)))
    built = build_star(lines)
    return StarTables(built.tables(), built.counts())


@pytest.mark.parametrize("name,expected", [
    ("dim_date", golden.DIM_DATE), ("dim_time", golden.DIM_TIME), ("dim_product", golden.DIM_PRODUCT),
    ("dim_customer", golden.DIM_CUSTOMER), ("fact_sales", golden.FACT_SALES),
])
def test_star_tables(star, name, expected):
    key = star[name].columns[0]
    assert _norm(star[name].orderBy(key).collect()) == _norm(expected)


def test_fact_schema(star):
    types = dict(star["fact_sales"].dtypes)
    assert types["quantity"] == "decimal(12,3)"
    assert types["unit_price"] == "decimal(14,4)"
    assert types["gross_amount"] == "decimal(27,7)"
    assert types["sale_key"] == "bigint" and types["is_cancelled"] == "int"


@pytest.mark.parametrize("check,expected", [
    (quality.table_counts, golden.TABLE_COUNTS),
    (quality.null_foreign_keys, golden.NULL_FOREIGN_KEYS),
    (reports.cancellation_summary, golden.CANCELLATION_SUMMARY),
    (reports.sales_by_region, golden.SALES_BY_REGION),
    (reports.sales_by_day_part, golden.SALES_BY_DAY_PART),
    (reports.top_products, golden.TOP_PRODUCTS),
])
def test_reports_in_order(star, check, expected):
    assert _norm(check(star).collect()) == _norm(expected)


def test_measure_consistency(star):
    rows = quality.measure_consistency(star).collect()
    assert len(rows) == 10
    assert [r["difference"] for r in rows] == [Decimal("0.0000")] * 7 + [None] + [Decimal("0.0000")] * 2


def test_same_star_from_a_landing_table(spark, star):
    rows = [line.split(",") for line in golden.EDGE_CSV.decode("iso-8859-1").splitlines()[1:]]
    rows[1] = ["1001", "20", 'FRAME 7", OAK', "2", "12/31/2010 6:00", "4.25", "501.0", "France"]
    landing = spark.createDataFrame(
        [("landing/2011-01-04/edge.csv", i + 1, None, *[None if v in ("", "N/A") else v for v in r])
         for i, r in enumerate(rows)],
        "src_file string, src_line bigint, landed_at timestamp_ntz, InvoiceNo string, StockCode string, "
        "Description string, Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, "
        "Country string")
    other = build_star(landing)
    for name in STAR_TABLES:
        key = star[name].columns[0]
        assert other.tables()[name].orderBy(key).collect() == star[name].orderBy(key).collect()


def test_split_file_gives_same_star(spark, star):
    lines = golden.EDGE_CSV.split(b"\n")
    header, body = lines[0], lines[1:-1]
    first = b"\n".join([header] + body[:5]) + b"\n"
    second = b"\r\n".join([header] + body[5:]) + b"\r\n"
    files = spark.createDataFrame([
        ("file:/landing/csv/2011-01-04/a.csv", dt.datetime(2011, 1, 5), len(first), bytearray(first)),
        ("file:/landing/csv/2011-01-04/b.csv", dt.datetime(2011, 1, 5), len(second), bytearray(second)),
    ], FILES_SCHEMA)
    other = build_star(as_invoice_lines(landing_rows(csv_file_records(files))))
    for name in STAR_TABLES:
        key = star[name].columns[0]
        assert other.tables()[name].orderBy(key).collect() == star[name].orderBy(key).collect()


def test_publish_and_read_back(spark, star, scratch):
    manifest = publish_tables(star.tables, scratch + "/wh")
    assert [tuple(r) for r in manifest.collect()] == [
        ("dim_date", 4), ("dim_time", 8), ("dim_product", 4), ("dim_customer", 5), ("fact_sales", 10)]
    stored = open_warehouse(spark, scratch + "/wh")
    for name in STAR_TABLES:
        assert stored[name].schema.simpleString() == star[name].schema.simpleString()
        key = star[name].columns[0]
        assert stored[name].orderBy(key).collect() == star[name].orderBy(key).collect()
    again = publish_tables(star.tables, scratch + "/wh")
    assert again.collect() == manifest.collect()


def test_header_only_file_gives_empty_star(spark):
    header = golden.EDGE_CSV.split(b"\n")[0] + b"\r\n\r\n"
    files = spark.createDataFrame(
        [("file:/landing/csv/2011-01-04/h.csv", dt.datetime(2011, 1, 5), len(header), bytearray(header))],
        FILES_SCHEMA)
    empty = build_star(as_invoice_lines(landing_rows(csv_file_records(files))))
    assert empty.counts() == {name: 0 for name in STAR_TABLES}
    tables = StarTables(empty.tables(), empty.counts())
    assert [tuple(r) for r in quality.null_foreign_keys(tables).collect()] == [(0, 0, 0, 0)]
