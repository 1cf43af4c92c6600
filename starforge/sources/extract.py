"""Choose the landing source: workbooks when any have landed, otherwise CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.csv_files import csv_file_records
from starforge.sources.landing_files import landing_rows, trimmed_header
from starforge.sources.workbooks import workbook_file_records


def load_landing_csv(landing_files: DataFrame) -> DataFrame:
    """Every landed CSV export as landing rows of text fields, in source order."""
    return landing_rows(csv_file_records(landing_files))


def load_landing_workbooks(workbook_files: DataFrame) -> DataFrame:
    """The first sheet of every landed workbook as landing rows of text fields, in source order."""
    return landing_rows(workbook_file_records(workbook_files))


def extract_landing(workbook_files: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Landing rows from the workbooks if at least one has landed, else from the CSV exports.

    The two sources are never mixed. Raises ``FileNotFoundError`` naming both when
    neither has any file.
    """
    if workbook_files.limit(1).count() > 0:
        return load_landing_workbooks(workbook_files)
    if landing_files.limit(1).count() > 0:
        return load_landing_csv(landing_files)
    raise FileNotFoundError("no landed files: neither workbook_files nor landing_files holds any file")


def extract_report(spark: SparkSession, file_headers: DataFrame, rows: int) -> DataFrame:
    """One row: how many files and landing rows were read, and the column names that the files really have."""
    names = file_headers.select(F.explode(trimmed_header("header")).alias("name")).where("name IS NOT NULL").distinct()
    return spark.createDataFrame([(file_headers.count(), rows, sorted(r.name for r in names.collect()))],
                                 "files bigint, rows bigint, source_columns array<string>")
