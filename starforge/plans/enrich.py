"""Enrichment: the derived columns every star builder reads, added to each staged line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, StarConfig
from starforge.functions.calendar import clock_hour, clock_minute, sale_date
from starforge.functions.retail import cancellation_flag, customer_type, fill_customer_id, gross_amount
from starforge.operators.lookup import lookup
from starforge.plans.staging import WALLCLOCK, stage_with_wallclock, typed_lines

ENRICHED_COLUMNS = (
    "src_file", "src_line", "invoice_no", "stock_code", "description", "quantity", "invoice_ts",
    "unit_price", "customer_id", "country", "sale_date", "hour", "minute", "is_cancelled",
    "gross_amount", "customer_type", "region",
)


def region_table(spark: SparkSession, regions: DataFrame | None, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """The country -> region lookup as a two-column table (``country``, ``region``)."""
    if regions is None:
        return spark.createDataFrame(sorted(config.country_regions.items()), "country string, region string")
    return regions.select("country", "region")


def with_region(df: DataFrame, regions: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``region`` by exact country match, defaulting when unmatched or null.

    The lookup side is small and fixed, so it is broadcast after a size check.
    """
    table = regions.select("country", F.col("region").alias("_region"))
    joined = lookup(df, table, "country")
    return joined.withColumn("region", F.coalesce(F.col("_region"), F.lit(config.default_region))).drop("_region")


def enrich_staged(staged: DataFrame, regions: DataFrame, config: StarConfig = DEFAULT_CONFIG,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """``with_region`` over ``derive_staged``."""
    return with_region(derive_staged(staged, config), regions, config).select(*ENRICHED_COLUMNS, *keep)


def derive_staged(staged: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Derived columns over staged lines that still carry their wall-clock time: all but the region."""
    cid = fill_customer_id(F.col("customer_id"), config.unknown_customer_id)
    return staged.withColumns({
        "sale_date": sale_date(WALLCLOCK),
        "hour": clock_hour(WALLCLOCK),
        "minute": clock_minute(WALLCLOCK),
        "is_cancelled": cancellation_flag("invoice_no", config.cancel_prefix),
        "gross_amount": gross_amount("quantity", "unit_price"),
        "customer_id": cid,
        "customer_type": customer_type(cid, config.unknown_customer_id, config.unknown_customer_type,
                                       config.registered_customer_type),
    })


def enrich_lines(landing: DataFrame, regions: DataFrame | None = None, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stage the landing lines and add date and clock parts, flag, amount, customer and region.

    One row per staged line; null customer ids become the unknown id.
    """
    staged = stage_with_wallclock(landing, config)
    return enrich_staged(staged, region_table(landing.sparkSession, regions, config), config)


def derive_lines(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """``enrich_lines`` without the region, for what does not report it."""
    derived = derive_staged(stage_with_wallclock(landing, config), config)
    return derived.select(*(c for c in ENRICHED_COLUMNS if c != "region"))


def derive_all_lines(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched columns, but the region, for every landing line, undated ones kept with a null ``sale_date``.

    Writing this once and filtering the stored copy on ``sale_date`` parses each line once;
    filtering before the write would make the optimizer evaluate the time parser twice.
    ``_id_missing`` marks lines whose customer id was filled with the unknown id; ``keep``
    names further landing columns to pass through.
    """
    typed = typed_lines(landing, config, keep).withColumn("_id_missing", F.col("customer_id").isNull())
    return derive_staged(typed, config).select(*(c for c in ENRICHED_COLUMNS if c != "region"), "_id_missing", *keep)
