"""Readers for landing tables stored as Parquet, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.staging import LANDING_SCHEMA

REGIONS_SCHEMA = "country string, region string"


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landing invoice lines: src_file, src_line, landed_at and the eight text fields.

    A table that lacks one of the columns is refused; read with a schema, it would come out as nulls.
    """
    stored = spark.read.parquet(path).columns
    if missing := [name for name in LANDING_SCHEMA.fieldNames() if name not in stored]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_country_regions(spark: SparkSession, path: str) -> DataFrame:
    """The country -> region lookup table."""
    return spark.read.schema(REGIONS_SCHEMA).parquet(path)


def table_path(source_dir: str, name: str) -> str:
    """Where a named landing table lives inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
