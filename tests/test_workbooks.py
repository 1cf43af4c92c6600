"""Workbooks written by the test read back exactly: strings, numbers, dates, gaps, 1904."""

import datetime as dt
import io
import zipfile

import pytest

from starforge.config import SOURCE_COLUMNS
from starforge.sources.csv_files import csv_file_records
from starforge.sources.extract import load_landing_workbooks
from starforge.sources.landing_files import column_profile
from starforge.sources.workbooks import column_index, number_text, workbook_file_records, workbook_sheets

FILES_SCHEMA = "path string, modificationTime timestamp_ntz, length bigint, content binary"
NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value, shared):
    if value is None:
        return ""
    kind, v = value
    if kind == "s":
        shared.append(v)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{v}</v></c>'
    return f'<c r="{ref}"><v>{v}</v></c>'


def make_workbook(rows, sheet_name="Lines", date1904=False):
    """A minimal .xlsx: first sheet from ``rows`` (lists of (kind, value) or None), a Notes sheet."""
    shared = []
    xml_rows = []
    for r, cells in enumerate(rows, start=1):
        body = "".join(_cell(f"{chr(65 + i)}{r}", v, shared) for i, v in enumerate(cells))
        xml_rows.append(f'<row r="{r}">{body}</row>')
    sheet1 = f'<?xml version="1.0"?><worksheet {NS}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sheet2 = (f'<?xml version="1.0"?><worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr">'
              f'<is><t>note</t></is></c></row></sheetData></worksheet>')
    sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    files = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types/>',
        "xl/workbook.xml": (f'<?xml version="1.0"?><workbook {NS} {RNS}>{pr}<sheets>'
                            f'<sheet name="{sheet_name}" sheetId="1" r:id="rId1"/>'
                            f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>'),
        "xl/worksheets/sheet1.xml": sheet1,
        "xl/worksheets/sheet2.xml": sheet2,
        "xl/sharedStrings.xml": f'<?xml version="1.0"?><sst {NS}>{sst}</sst>',
        "xl/styles.xml": (f'<?xml version="1.0"?><styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/>'
                          f'<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


HEADER = [("s", n) for n in ["InvoiceNo", " StockCode ", "Description", "Quantity", "InvoiceDate", "UnitPrice",
                             "CustomerID", "Country"]]


def test_round_trip(spark):
    # Made-up invoice lines: shared and inline strings, whole and fractional numbers, date
    # serials (one before the 1900 leap-day gap), a text "date", an empty row and gaps.
    rows = [
        HEADER,
        [("n", 900001), ("s", "T100A"), ("inline", "BLUE TEST MUG"), ("n", 6), ("date", 40513.3534722222),
         ("n", 2.55), ("n", 19001), ("s", "United Kingdom")],
        [("s", "C900002"), ("n", 555), None, ("n", -1), ("s", "not a date"), ("n", 0.1), None, ("s", "NA")],
        [],
        [("s", "900003"), ("s", "POST"), ("s", "POSTAGE"), ("n", 1.5), ("date", 60.5), ("n", 18), ("n", 12346.5),
         ("s", "France")],
    ]
    book = make_workbook(rows)
    book1904 = make_workbook(rows[:2], sheet_name="Sheet1", date1904=True)
    files = spark.createDataFrame([
        ("file:/landing/xlsx/2010-12-01/a.xlsx", dt.datetime(2010, 12, 2), len(book), bytearray(book)),
        ("file:/landing/xlsx/2010-12-01/b.xlsx", dt.datetime(2010, 12, 2), len(book1904), bytearray(book1904)),
    ], FILES_SCHEMA)
    got = [tuple(r) for r in load_landing_workbooks(files).orderBy("src_seq").collect()]
    assert got == [
        ("file:/landing/xlsx/2010-12-01/a.xlsx", 1, 1, "900001", "T100A", "BLUE TEST MUG", "6",
         "2010-12-01 08:29:00", "2.55", "19001", "United Kingdom"),
        ("file:/landing/xlsx/2010-12-01/a.xlsx", 2, 2, "C900002", "555", None, "-1", "not a date", "0.1", None, None),
        ("file:/landing/xlsx/2010-12-01/a.xlsx", 4, 3, "900003", "POST", "POSTAGE", "1.5", "1900-02-28 12:00:00",
         "18", "12346.5", "France"),
        ("file:/landing/xlsx/2010-12-01/b.xlsx", 1, 4, "900001", "T100A", "BLUE TEST MUG", "6",
         "2014-12-02 08:29:00", "2.55", "19001", "United Kingdom"),
    ]
    sheets = [tuple(r) for r in workbook_sheets(files).orderBy("path", "sheet_index").collect()]
    assert sheets == [
        ("file:/landing/xlsx/2010-12-01/a.xlsx", 1, "Lines", True, False, 3),
        ("file:/landing/xlsx/2010-12-01/a.xlsx", 2, "Notes", False, False, 0),
        ("file:/landing/xlsx/2010-12-01/b.xlsx", 1, "Sheet1", True, True, 1),
        ("file:/landing/xlsx/2010-12-01/b.xlsx", 2, "Notes", False, True, 0),
    ]


@pytest.mark.parametrize("value,text", [(12.0, "12"), (2.55, "2.55"), (1e-05, "0.00001"), (-3.0, "-3"),
                                        (12346.5, "12346.5"), (1e16, "10000000000000000")])
def test_number_text(value, text):
    assert number_text(value) == text


def test_column_index():
    assert [column_index(r) for r in ("A1", "H2", "Z9", "AA10", "AB3")] == [0, 7, 25, 26, 27]


def test_test_data_workbooks_read(spark, data_dir):
    from starforge import jobs
    rows = jobs.load_landing_workbooks(spark, f"{data_dir}/odd").collect()
    assert rows and all(r.InvoiceNo is not None or r.StockCode is not None for r in rows)
    assert len({r.src_seq for r in rows}) == len(rows)


def test_strict_namespace_workbook(spark):
    # A made-up one-line workbook, rewritten into the strict spreadsheetml namespaces.
    strict = "http://purl.oclc.org/ooxml/spreadsheetml/main"
    book = make_workbook([HEADER, [("n", 1), ("s", "A1"), ("inline", "MUG"), ("n", 2), ("date", 45000.5),
                                   ("n", 1.25), ("n", 7), ("s", "France")]])
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as src, zipfile.ZipFile(buf, "w") as dst:
        for name in src.namelist():
            dst.writestr(name, src.read(name).replace(
                b"http://schemas.openxmlformats.org/spreadsheetml/2006/main", strict.encode()).replace(
                b"http://schemas.openxmlformats.org/officeDocument/2006/relationships",
                b"http://purl.oclc.org/ooxml/officeDocument/relationships"))
    data = buf.getvalue()
    files = spark.createDataFrame([("file:/landing/xlsx/s.xlsx", dt.datetime(2023, 3, 1), len(data), bytearray(data))],
                                  FILES_SCHEMA)
    row = load_landing_workbooks(files).collect()[0]
    assert (row.InvoiceNo, row.StockCode, row.Description, row.InvoiceDate, row.UnitPrice) == (
        "1", "A1", "MUG", "2023-03-15 12:00:00", "1.25")


def test_delivered_columns_are_profiled(spark):
    """Added, renamed and emptied columns, a short record and a header-only file."""
    files = {"a.csv": b"InvoiceNo, StockCode ,Notes\n1,A,x\n2,NA\n", "b.csv": b"InvoiceNo,Stock Code\n", "c.csv": b"InvoiceNo,Notes\n,\n"}
    exports = spark.createDataFrame([(path, None, len(text), text) for path, text in files.items()], FILES_SCHEMA)
    found = {r.column_name: tuple(r)[2:] for r in column_profile(csv_file_records(exports), "csv").collect()}
    assert found == {"InvoiceNo": (True, 3, "a.csv", "c.csv", 3, 2), "StockCode": (True, 1, "a.csv", "a.csv", 2, 1),
                     "Notes": (False, 2, "a.csv", "c.csv", 3, 1), "Stock Code": (False, 1, "b.csv", "b.csv", 0, 0)}
    book = make_workbook([[("s", "InvoiceNo"), ("s", "Extra ")], [("n", 5)], [("inline", ""), ("n", 7)]])
    books = spark.createDataFrame([("w.xlsx", None, len(book), book)], FILES_SCHEMA)
    assert {r.column_name: (r.row_count, r.filled_count) for r in column_profile(workbook_file_records(books), "workbook").collect()} \
        == {"InvoiceNo": (2, 1), "Extra": (2, 1)}


def test_a_row_of_empty_cells_is_a_row(spark):
    book = make_workbook([[("s", name) for name in SOURCE_COLUMNS], [("s", "1")], [("inline", "")]])
    emptied = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(emptied, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name).replace(b' t="inlineStr"><is><t xml:space="preserve"></t></is></c>', b"/>"))
    data = emptied.getvalue()
    rows = load_landing_workbooks(spark.createDataFrame([("w.xlsx", None, len(data), data)], FILES_SCHEMA)).orderBy("record_no").collect()
    assert [(r.record_no, r.InvoiceNo) for r in rows] == [(1, "1"), (2, None)]
