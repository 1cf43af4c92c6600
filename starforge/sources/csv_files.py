"""Latin-1 CSV exports, decoded and split into records inside the JVM.

Each landed file is one row (the binary-file listing layout: path, modificationTime,
length, content). ``decode`` turns the bytes into text and two possessive regular
expressions split it: one finds whole records (a quoted field may hold commas, CR, LF and
doubled quotes; LF or CRLF ends a record outside quotes), the other the fields of a record.
No Python runs per row, and files are processed in parallel, one file per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A quoted field ("..." with "" for a quote), or an unquoted run without comma or line end, in which a
# quote that does not come first, and a carriage return without a line feed, are ordinary text.
_FIELD_TEXT = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+)'
RECORD_PATTERN = _FIELD_TEXT + r"(?:," + _FIELD_TEXT + r")*+"
# A field inside one record: starts at the record start or after a comma.
FIELD_PATTERN = r'(?<=^|,)(?:"(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'

ENCODING = "ISO-8859-1"


def unquote(field: Column) -> Column:
    """Field text as written: surrounding quotes removed and doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 0), unquote)


def csv_file_records(files: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """The file-records layout for CSV files: header and numbered non-blank data records."""
    text = F.decode(F.col("content"), encoding)
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0), lambda r: r != "")
    split = files.select("path", records.alias("_records"))
    data = F.transform(
        F.slice(F.col("_records"), 2, F.greatest(F.size("_records") - 1, F.lit(0))),
        lambda r, i: F.struct((i + 1).cast("bigint").alias("record_no"), split_fields(r).alias("fields")),
    )
    return split.select(
        "path",
        F.when(F.size("_records") > 0, split_fields(F.element_at("_records", 1))).alias("header"),
        data.alias("records"),
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of landed files in the binary-file layout (path, modificationTime, length,
    content), the form ``csv_file_records`` and the workbook reader take."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)


def csv_file_headers(files: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """The file-records layout with the header only (no records): one anchored match of the
    first non-blank record per file, so checking headers does not split whole files."""
    text = F.decode(F.col("content"), encoding)
    first = F.regexp_extract(text, r"^(?:\r?\n)*(" + RECORD_PATTERN + ")", 1)
    return files.select(
        "path",
        F.when(F.length(first) > 0, split_fields(first)).alias("header"),
        F.array().cast("array<struct<record_no: bigint, fields: array<string>>>").alias("records"),
    )
