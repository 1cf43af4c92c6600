"""Daily sales kept current while landing rows stream in.

Landing files arriving in a folder are read as a stream with an explicit schema, staged
with the batch rules, and folded into one running aggregate per sale date. The state is
one row per calendar day (a fixed bound), so no watermark is needed and late invoices,
however late, still count. Each micro-batch rewrites the complete daily table; progress
and state live in the checkpoint, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.config import DEFAULT_CONFIG, StarConfig
from starforge.functions.calendar import sale_date
from starforge.functions.retail import cancellation_flag, gross_amount, money
from starforge.plans.staging import LANDING_SCHEMA, WALLCLOCK, stage_with_wallclock

DAILY_COLUMNS = ("sale_date", "line_count", "cancelled_lines", "total_amount")


def daily_totals(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running per-date totals over landing rows (batch or streaming), amounts unrounded."""
    staged = stage_with_wallclock(landing, config)
    lines = staged.select(
        sale_date(WALLCLOCK).alias("sale_date"),
        cancellation_flag("invoice_no", config.cancel_prefix).alias("is_cancelled"),
        gross_amount("quantity", "unit_price").alias("gross_amount"),
    )
    return lines.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("is_cancelled") == 1).alias("cancelled_lines"),
        F.sum("gross_amount").alias("amount"),
    )


def start_daily_sales(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str, *,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      config: StarConfig = DEFAULT_CONFIG) -> StreamingQuery:
    """Start the stream from Parquet landing files under ``landing_dir`` into ``table_dir``."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    totals = daily_totals(reader.parquet(landing_dir), config)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("sale_date", "line_count", "cancelled_lines", money("amount").alias("total_amount")) \
            .write.mode("overwrite").parquet(table_dir)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily table as last written by the stream."""
    return spark.read.parquet(table_dir).select(*DAILY_COLUMNS)
