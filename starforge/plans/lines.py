"""Analyses over the staged and enriched lines themselves, before or beside the star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, StarConfig
from starforge.functions.retail import money
from starforge.operators.lookup import lookup
from starforge.plans.dimensions import last_product_lines


def invoice_totals(enriched: DataFrame) -> DataFrame:
    """Per invoice number (exact text): lines, total, flag, customers and first sale time."""
    return (
        enriched.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.max("is_cancelled").alias("is_cancelled"),
            F.count(F.lit(1)).alias("line_count"),
            money(F.sum("gross_amount")).alias("total_amount"),
            F.min("invoice_ts").alias("first_invoice_ts"),
            F.min("customer_id").alias("customer_id"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .select("invoice_no", "is_cancelled", "line_count", "total_amount", "first_invoice_ts",
                "customer_id", "customer_count")
    )


def approx_monthly_active_customers(enriched: DataFrame, config: StarConfig = DEFAULT_CONFIG,
                                    relative_sd: float = 0.01) -> DataFrame:
    """Per calendar month: exact lines and an estimate of distinct registered customers.

    HyperLogLog++ sketches merge map-side, so the estimate costs one small shuffle however
    large a month is; at ``relative_sd`` 1% the result stays well inside a 5% error bound.
    """
    registered = F.when(F.col("customer_id") != config.unknown_customer_id, F.col("customer_id"))
    return (
        enriched.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"),
             F.approx_count_distinct(registered, relative_sd).cast("double").alias("active_customers"))
        .orderBy("year", "month")
    )


def customers_with_several_countries(enriched: DataFrame, dim_customer: DataFrame,
                                     config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registered customers whose lines name two or more distinct countries, with the last
    country and region the customer dimension credits their whole history to."""
    per_customer = (
        enriched.where(F.col("customer_id") != config.unknown_customer_id)
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("country")).alias("countries"), F.count(F.lit(1)).alias("line_count"))
        .where(F.size("countries") >= 2)
    )
    last = dim_customer.select("customer_id", F.col("country").alias("last_country"),
                               F.col("region").alias("last_region"))
    return (per_customer.join(last, "customer_id", "left")
            .select("customer_id", "countries", "last_country", "last_region", "line_count"))


def country_region_lookup(staged: DataFrame, regions: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct staged country text (null included), its region and whether it matched."""
    counted = staged.groupBy("country").agg(F.count(F.lit(1)).alias("line_count"))
    table = regions.select("country", F.col("region").alias("_region"))
    joined = lookup(counted, table, "country")
    return joined.select(
        "country",
        F.coalesce("_region", F.lit(config.default_region)).alias("region"),
        F.col("_region").isNotNull().alias("mapped"),
        "line_count",
    ).orderBy("country")


def products_without_description(staged: DataFrame, dim_product: DataFrame, config: StarConfig = DEFAULT_CONFIG,
                                 files: DataFrame | None = None) -> DataFrame:
    """Products whose dimension description is the default label, where their last line sits,
    and whether any earlier line had text. ``files`` lists the source files if they are known already."""
    last = last_product_lines(staged, files)
    flagged = dim_product.where(F.col("description") == config.missing_description).select("product_key", "stock_code")
    joined = flagged.join(last, "stock_code", "inner")
    return joined.select(
        "product_key", "stock_code", F.col("src_file").alias("last_src_file"), F.col("src_line").alias("last_src_line"),
        "had_text", "line_count",
    )
