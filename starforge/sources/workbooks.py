"""Office Open XML (.xlsx) workbooks, decoded on the executors.

Spark has no workbook data source, so each workbook (one row of the binary-file layout)
is unzipped and its sheet XML streamed through ``iterparse`` inside ``mapInArrow``. The
Python step only turns cells into text; mapping fields by header name, null tokens and
source order are the Spark steps shared with the CSV reader. Workbooks cannot be split,
so the parallelism is across files.

Cell text follows the stored values: shared and inline strings as stored; numbers as the
shortest decimal text (whole numbers without a fraction); numbers formatted as dates as
``yyyy-MM-dd HH:mm:ss`` from the serial in the workbook's 1900 or 1904 date system,
rounded to the nearest second. Absent cells are null.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from starforge.sources.landing_files import FILE_RECORDS_SCHEMA

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = frozenset(range(14, 23)) | frozenset(range(27, 37)) | frozenset(range(45, 48)) \
    | frozenset(range(50, 59))

SHEETS_SCHEMA = "path string, sheet_index int, sheet_name string, is_first boolean, date1904 boolean, data_rows bigint"

_Q = "{%s}" % MAIN_NS

# The decoder runs in executor Python workers; ship this module's code with the task so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _text(elem: ElementTree.Element, q: str = _Q) -> str:
    """Text of a string item: its ``t`` element or its rich-text runs, phonetic runs skipped."""
    parts = []
    for child in elem:
        if child.tag == q + "t":
            parts.append(child.text or "")
        elif child.tag == q + "r":
            t = child.find(q + "t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _namespace(root: ElementTree.Element) -> str:
    """The ``{uri}`` prefix of a part's root element (transitional or strict spreadsheetml)."""
    return root.tag[: root.tag.index("}") + 1] if root.tag.startswith("{") else ""


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", code)
    return bool(re.search(r"[dmyhs]", cleaned, re.IGNORECASE)) and cleaned.lower() != "general"


class Workbook:
    """The parts of one workbook needed to read its sheets as text."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        wb = ElementTree.fromstring(self.zip.read("xl/workbook.xml"))
        q = self.q = _namespace(wb)
        pr = wb.find(q + "workbookPr")
        flag = (pr.get("date1904") if pr is not None else None) or "0"
        self.date1904 = flag.lower() in ("1", "true")
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ElementTree.fromstring(self.zip.read("xl/_rels/workbook.xml.rels")):
                target = rel.get("Target", "")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath("xl/" + target)
                rels[rel.get("Id")] = path
        self.sheets = []
        sheets = wb.find(q + "sheets")
        for sheet in (sheets if sheets is not None else []):
            rid = next((v for k, v in sheet.attrib.items() if k.endswith("}id")), None)
            self.sheets.append((sheet.get("name"), rels.get(rid)))
        self.shared = []
        if "xl/sharedStrings.xml" in names:
            for _, elem in ElementTree.iterparse(self.zip.open("xl/sharedStrings.xml")):
                if elem.tag == q + "si":
                    self.shared.append(_text(elem, q))
                    elem.clear()
        self.date_styles = set()
        if "xl/styles.xml" in names:
            styles = ElementTree.fromstring(self.zip.read("xl/styles.xml"))
            custom = {}
            fmts = styles.find(q + "numFmts")
            for fmt in (fmts if fmts is not None else []):
                custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode", "")
            xfs = styles.find(q + "cellXfs")
            for i, xf in enumerate(xfs if xfs is not None else []):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                    self.date_styles.add(i)

    def serial_text(self, value: float) -> str:
        if self.date1904:
            base = dt.datetime(1904, 1, 1)
        else:
            # The 1900 system counts a nonexistent 1900-02-29 as day 60.
            base = dt.datetime(1899, 12, 31) if value < 60 else dt.datetime(1899, 12, 30)
        seconds = math.floor(value * 86400 + 0.5)
        return (base + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")

    def cell_text(self, cell: ElementTree.Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            node = cell.find(self.q + "is")
            return _text(node, self.q) if node is not None else None
        v = cell.find(self.q + "v")
        if v is None or v.text is None:
            return None
        raw = v.text
        if kind == "s":
            return self.shared[int(raw)]
        if kind == "b":
            return "TRUE" if raw.strip() in ("1", "true") else "FALSE"
        if kind in ("str", "e", "d"):
            return raw
        number = float(raw)
        if int(cell.get("s", "0")) in self.date_styles and math.isfinite(number):
            return self.serial_text(number)
        return number_text(number)

    def rows(self, sheet_path: str) -> Iterator[tuple[int, list[str | None]]]:
        """(sheet row number, cell texts by column) for rows that hold at least one cell, be it empty."""
        next_row = 1
        for _, elem in ElementTree.iterparse(self.zip.open(sheet_path)):
            if elem.tag != self.q + "row":
                continue
            number = int(elem.get("r", next_row))
            next_row = number + 1
            cells: dict[int, str | None] = {}
            col = 0
            for cell in elem.iter(self.q + "c"):
                ref = cell.get("r")
                col = column_index(ref) if ref else col
                cells[col] = self.cell_text(cell)
                col += 1
            elem.clear()
            if cells:
                width = max(cells) + 1
                yield number, [cells.get(i) for i in range(width)]


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    idx = 0
    for ch in ref:
        if ch.isalpha():
            idx = idx * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return idx - 1


def number_text(value: float) -> str:
    """Shortest decimal text of a number, with no exponent and no fraction when whole."""
    if math.isfinite(value) and value == int(value):
        return str(int(value))
    text = format(Decimal(repr(value)), "f")
    return text


def _workbook_records(batches: Iterator[pa.RecordBatch], header_only: bool = False) -> Iterator[pa.RecordBatch]:
    """One batch per workbook, so a task holds the rows of a single one at a time."""
    record_type = pa.struct([("record_no", pa.int64()), ("fields", pa.list_(pa.string()))])
    schema = pa.schema([("path", pa.string()), ("header", pa.list_(pa.string())),
                        ("records", pa.list_(record_type))])
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            book = Workbook(content.as_py())
            header, records = None, []
            if book.sheets and book.sheets[0][1]:
                for i, (number, cells) in enumerate(book.rows(book.sheets[0][1])):
                    if i == 0:
                        header = cells
                        if header_only:
                            break
                    else:
                        records.append({"record_no": number - 1, "fields": cells})
            yield pa.RecordBatch.from_pydict({"path": [path.as_py()], "header": [header], "records": [records]}, schema=schema)


def workbook_file_records(files: DataFrame) -> DataFrame:
    """The file-records layout for workbooks: first sheet's header and data rows."""
    return files.select("path", "content").mapInArrow(_workbook_records, FILE_RECORDS_SCHEMA)


def _workbook_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _workbook_records(batches, header_only=True)


def workbook_file_headers(files: DataFrame) -> DataFrame:
    """The file-records layout with the first sheet's header only; decoding stops at that row."""
    return files.select("path", "content").mapInArrow(_workbook_headers, FILE_RECORDS_SCHEMA)


def _sheet_listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("sheet_index", pa.int32()), ("sheet_name", pa.string()),
                        ("is_first", pa.bool_()), ("date1904", pa.bool_()), ("data_rows", pa.int64())])
    for batch in batches:
        out = {name: [] for name in schema.names}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            book = Workbook(content)
            for i, (name, sheet_path) in enumerate(book.sheets, start=1):
                rows = sum(1 for _ in book.rows(sheet_path)) if sheet_path else 0
                out["path"].append(path)
                out["sheet_index"].append(i)
                out["sheet_name"].append(name)
                out["is_first"].append(i == 1)
                out["date1904"].append(book.date1904)
                out["data_rows"].append(max(rows - 1, 0))
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def workbook_sheets(files: DataFrame) -> DataFrame:
    """Each workbook's sheets in workbook order, its date system and data rows per sheet."""
    return files.select("path", "content").mapInArrow(_sheet_listing, SHEETS_SCHEMA)
