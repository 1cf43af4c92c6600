"""CSV exports loaded into the landing table as they arrive in the landing folder.

The folder is watched with the binary-file source (explicit schema), so each arriving
file is one row; it is split into records with the same JVM parser as the batch loader and
appended to a Parquet landing table. The file source's log in the checkpoint records every
file once, and the Parquet sink commits each micro-batch exactly once, so a restart after a
stop neither skips nor repeats a file. ``src_seq`` is left out: arrival order need not be
path order, and numbering belongs to the batch reader of the finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starforge.config import SOURCE_COLUMNS
from starforge.sources.csv_files import csv_file_records
from starforge.sources.landing_files import landing_rows

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
STREAM_COLUMNS = ("path", "record_no", *SOURCE_COLUMNS)


def start_csv_landing(spark: SparkSession, landing_glob: str, table_dir: str, checkpoint: str, *,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      file_format: str = "binaryFile") -> StreamingQuery:
    """Start loading CSV files matching ``landing_glob`` (oldest first) into ``table_dir``.

    With ``file_format`` "parquet" the glob matches Parquet files whose rows hold the CSV files, in the
    columns of the binary-file source.
    """
    reader = spark.readStream.format(file_format).schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing_glob)
    rows = landing_rows(csv_file_records(files), with_sequence=False)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landing_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*STREAM_COLUMNS)
