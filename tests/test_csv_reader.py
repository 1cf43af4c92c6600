"""The JVM CSV reader against Python's csv module, plus header rules."""

import csv
import datetime as dt
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from starforge import jobs
from starforge.config import NULL_TOKENS, SOURCE_COLUMNS
from starforge.sources.csv_files import csv_file_records
from starforge.sources.extract import extract_landing, load_landing_csv
from starforge.sources.landing_files import column_check, header_fields, trimmed_header

FILES_SCHEMA = "path string, modificationTime timestamp_ntz, length bigint, content binary"


def _expected_rows(files_df):
    out = []
    for row in files_df.orderBy("path").collect():
        records = [r for r in csv.reader(io.StringIO(bytes(row.content).decode("latin-1"), newline="")) if r]
        if not records:
            continue
        names = [h.strip() for h in records[0]]
        for i, rec in enumerate(records[1:], start=1):
            values = []
            for col in SOURCE_COLUMNS:
                j = names.index(col)
                v = rec[j] if j < len(rec) else None
                values.append(None if v is None or v in NULL_TOKENS else v)
            out.append((row.path, i, *values))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_python_csv(spark, data_dir, folder):
    files = jobs.csv_files(spark, f"{data_dir}/{folder}")
    got = load_landing_csv(files).orderBy("src_seq").collect()
    expected = _expected_rows(files)
    assert [(r.path, r.record_no, *[r[c] for c in SOURCE_COLUMNS]) for r in got] == expected
    assert [r.src_seq for r in got] == list(range(1, len(expected) + 1))


def _files(spark, *contents):
    return spark.createDataFrame(
        [(f"file:/landing/csv/2023-01-0{i}/f{i}.csv", dt.datetime(2023, 1, i + 1), len(c), bytearray(c))
         for i, c in enumerate(contents, start=1)], FILES_SCHEMA)


HEADER = b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def test_quoted_line_breaks_crlf_and_extra_column(spark):
    # Made-up export: a quoted field with CRLF inside, an extra trailing Notes column.
    body = HEADER + b',Notes\r\n1,A,"two\r\nlines, ""q""",1,1/1/2023 1:00,1.00,7,UK,x\r\n2,B,,2,1/1/2023 2:00,2,,UK,\r\n'
    rows = load_landing_csv(_files(spark, body)).orderBy("record_no").collect()
    assert [r.Description for r in rows] == ['two\r\nlines, "q"', None]
    assert [r.record_no for r in rows] == [1, 2]


def test_header_names_are_trimmed_and_reordered(spark):
    body = b" Country ,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\nUK,1,A,d,1,x,1,7\n"
    row = load_landing_csv(_files(spark, body)).collect()[0]
    assert (row.Country, row.InvoiceNo, row.CustomerID) == ("UK", "1", "7")
    names = [(r.position, r.raw_name, r.name) for r in header_fields(csv_file_records(_files(spark, body))).collect()]
    assert names[0] == (1, " Country ", "Country")


def test_missing_column_fails_naming_it(spark):
    body = b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,Country\n1,A,d,1,x,1,UK\n"
    check = column_check(csv_file_records(_files(spark, body))).collect()[0]
    assert check.missing == ["CustomerID"] and check.extra == [] and check.ok is False
    with pytest.raises((PySparkException, CapturedException), match="CustomerID"):
        load_landing_csv(_files(spark, body)).collect()


def test_neither_source_is_not_found(spark):
    empty = spark.createDataFrame([], FILES_SCHEMA)
    with pytest.raises(FileNotFoundError, match="workbook_files.*landing_files"):
        extract_landing(empty, empty)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_header_only_reading_matches_full_split(spark, data_dir, folder):
    from starforge.sources.csv_files import csv_file_headers
    from starforge.sources.workbooks import workbook_file_headers, workbook_file_records

    files = jobs.csv_files(spark, f"{data_dir}/{folder}")
    full = {r.path: r.header for r in csv_file_records(files).collect()}
    assert {r.path: r.header for r in csv_file_headers(files).collect()} == full
    books = jobs.workbook_files(spark, f"{data_dir}/{folder}")
    assert ({r.path: r.header for r in workbook_file_headers(books).collect()}
            == {r.path: r.header for r in workbook_file_records(books).collect()})


def test_header_after_blank_lines(spark):
    body = b"\r\n\n" + HEADER + b"\n1,A,d,1,1/1/2023 1:00,1,7,UK\n"
    from starforge.sources.csv_files import csv_file_headers
    header = csv_file_headers(_files(spark, body)).collect()[0].header
    assert header == HEADER.decode().split(",")
    assert csv_file_records(_files(spark, body)).collect()[0].header == header


def test_stray_quotes_carriage_returns_and_no_break_spaces(spark):
    # A made-up file.
    content = 'a,\u00a0b\u00a0\r\nSIGN 7" OAK,1\none\rline,"x, ""y"""\n"z"\n'.encode("latin-1")
    files = spark.createDataFrame([("f", bytearray(content))], "path string, content binary")
    row = csv_file_records(files).select(trimmed_header(F.col("header")).alias("header"), "records").first()
    assert row.header == ["a", "b"]
    assert [r.fields for r in row.records] == [['SIGN 7" OAK', "1"], ["one\rline", 'x, "y"'], ["z"]]


def test_rows_are_numbered_through_files_of_any_length(spark):
    """Made-up exports: a header alone, a long one, and one listed twice."""
    head = ",".join(SOURCE_COLUMNS)
    texts = [head, head + "\n1,a,,,,,,\n2,b,,,,,,", head + "".join(f"\n{i},x,,,,,," for i in range(3000))]
    files = _files(spark, *[t.encode("latin-1") for t in texts])
    files = files.unionByName(files.where("path LIKE '%f2.csv'"))
    rows = load_landing_csv(files).orderBy("src_seq").collect()
    assert [r.src_seq for r in rows] == list(range(1, 3005))
    assert [r.InvoiceNo for r in rows] == ["1", "2", "1", "2", *map(str, range(3000))]
