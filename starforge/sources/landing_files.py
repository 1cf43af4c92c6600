"""Landing rows from landed export files, whatever their format.

A format reader turns each file into one row of the *file records* layout:

    path string, header array<string>, records array<struct<record_no bigint, fields array<string>>>

where ``header`` holds the raw header names and ``records`` the data records in file
order. From there the work is shared and stays in Spark: fields are taken by trimmed header
name, null tokens become null, a missing required column fails the job naming it, and
``src_seq`` numbers every row by (path, record_no) without a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.config import NULL_TOKENS, SOURCE_COLUMNS
from starforge.functions.parsing import null_if_token
from starforge.operators.keys import total_before
from starforge.operators.lookup import lookup
from starforge.session import materialize

FILE_RECORDS_SCHEMA = (
    "path string, header array<string>, "
    "records array<struct<record_no: bigint, fields: array<string>>>"
)
LANDING_ROW_COLUMNS = ("path", "record_no", "src_seq", *SOURCE_COLUMNS)
_FILE = "_file"
_PLACE = "_place"


def trim_name(c: Column) -> Column:
    """A header name without surrounding white space, no-break spaces included (inner spaces and case are kept)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def trimmed_header(header: Column) -> Column:
    return F.transform(header, trim_name)


def missing_columns(header: Column, required: Sequence[str] = SOURCE_COLUMNS) -> Column:
    """The required names absent from the (trimmed) header, in the required order."""
    names = trimmed_header(header)
    return F.filter(F.array(*[F.lit(n) for n in required]), lambda n: ~F.coalesce(F.array_contains(names, n),
                                                                                    F.lit(False)))


def extra_columns(header: Column, required: Sequence[str] = SOURCE_COLUMNS) -> Column:
    """The trimmed header names that are not required, in header order."""
    wanted = F.array(*[F.lit(n) for n in required])
    return F.filter(trimmed_header(header), lambda n: ~F.array_contains(wanted, n))


def column_check(file_records: DataFrame) -> DataFrame:
    """Per file: which required columns are missing, which extra ones are present, and ok."""
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    return file_records.select(
        "path",
        missing_columns(header).alias("missing"),
        extra_columns(header).alias("extra"),
        (F.size(missing_columns(header)) == 0).alias("ok"),
    )


def _require_columns(header: Column, path: Column) -> Column:
    """True, or a runtime error naming the first missing required column and the file."""
    names = trimmed_header(F.coalesce(header, F.array().cast("array<string>")))
    check = F.lit(True)
    for name in reversed(SOURCE_COLUMNS):
        present = F.coalesce(F.array_contains(names, name), F.lit(False))
        check = F.when(~present, F.raise_error(F.concat(
            F.lit(f"landing file is missing required column {name}: "), path))).otherwise(check)
    return check


def landing_rows(file_records: DataFrame, tokens: Sequence[str] = NULL_TOKENS, *,
                 with_sequence: bool = True) -> DataFrame:
    """Landing rows (path, record_no, src_seq, eight text fields) from the file-records layout.

    Fails the job when a file lacks a required column. ``src_seq`` is 1..N over all rows by path, then
    record_no (files of equal path follow each other). A row's number is its place in its file plus the rows
    of the files before, so the rows are written once, below the checkpoint folder, and never sorted.
    """
    names = trimmed_header(F.col("header"))
    if with_sequence:
        # Tagging files first also keeps the check of their columns from splitting the text a second time.
        file_records = file_records.withColumn(_FILE, F.monotonically_increasing_id())
    tag = [_FILE] if with_sequence else []
    rows = (file_records.where(_require_columns(F.col("header"), F.col("path")))
            .select("path", *tag, "records", *[F.array_position(names, n).cast("int").alias(f"_pos_{n}") for n in SOURCE_COLUMNS])
            .select("path", *tag, *[f"_pos_{n}" for n in SOURCE_COLUMNS], F.posexplode("records").alias(_PLACE, "_r")))
    values = [null_if_token(F.when(F.col(f"_pos_{n}") > 0, F.try_element_at("_r.fields", F.col(f"_pos_{n}"))), tokens).alias(n)
              for n in SOURCE_COLUMNS]
    if not with_sequence:
        return rows.select("path", "_r.record_no", *values)
    written = materialize(rows.select("path", "_r.record_no", *values, _FILE, _PLACE), "landing_rows")
    files = written.groupBy("path", _FILE).agg(F.count(F.lit(1)).alias("_rows"))
    before = total_before(files, ["path", _FILE], "_rows", "_before", label="landed_files").select(_FILE, "_before")
    return (lookup(written, before, _FILE, how="inner")
            .withColumn("src_seq", F.col("_before") + F.col(_PLACE) + 1).select(*LANDING_ROW_COLUMNS))


def column_profile(file_records: DataFrame, source: str, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """The columns that files really deliver: one row per distinct trimmed header name.

    source, column_name, required, file_count, first_path, last_path, row_count (data rows of the files with
    the column) and filled_count (those whose field is not null after the loader's null rules; a record too
    short to reach the column has null there). Nothing is required here, so files that the loader refuses
    show what they have instead. Each file is counted within its own row before files are added up.
    """
    names = trimmed_header(F.coalesce("header", F.array().cast("array<string>")))
    columns = (file_records.select("path", "records", names.alias("_names"))
               .select("path", "records", "_names", F.explode(F.array_distinct("_names")).alias("column_name")).where("column_name IS NOT NULL")
               .withColumn("_at", F.array_position("_names", F.col("column_name")).cast("int")))
    filled = F.filter("records", lambda r: null_if_token(F.try_element_at(r["fields"], F.col("_at")), tokens).isNotNull())
    return (columns.select("path", "column_name", F.size("records").alias("rows"), F.size(filled).alias("filled"))
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("file_count"), F.min("path").alias("first_path"), F.max("path").alias("last_path"),
                                        F.sum("rows").alias("row_count"), F.sum("filled").alias("filled_count"))
            .select(F.lit(source).alias("source"), "column_name", F.col("column_name").isin(*SOURCE_COLUMNS).alias("required"),
                    "file_count", "first_path", "last_path", "row_count", "filled_count"))


def header_fields(file_records: DataFrame) -> DataFrame:
    """One row per file and header field: 1-based position, raw name and trimmed name."""
    return file_records.select(
        "path", F.posexplode_outer(F.coalesce("header", F.array(F.lit(None).cast("string")))).alias("_i", "raw_name")
    ).select(
        "path", (F.col("_i") + 1).cast("int").alias("position"), "raw_name", trim_name(F.col("raw_name")).alias("name")
    )


def as_invoice_lines(landing: DataFrame) -> DataFrame:
    """Landing rows in the invoice-lines layout: path as src_file, record_no as src_line.

    Ordering by (src_file, src_line) is then the files' source order, the order of src_seq.
    """
    return landing.select(
        F.col("path").alias("src_file"), F.col("record_no").alias("src_line"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"), *SOURCE_COLUMNS,
    )
