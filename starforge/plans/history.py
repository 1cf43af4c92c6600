"""What the customer dimension's last-country rule leaves out: the countries of each customer over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, StarConfig
from starforge.functions.retail import customer_type, money
from starforge.operators.dedup import keep_last
from starforge.operators.keys import Numbered, sequence_rows
from starforge.plans.enrich import with_region
from starforge.plans.staging import ORDER_COLUMNS


def dim_customer_history(derived: DataFrame, regions: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> Numbered:
    """A slowly changing customer dimension: one row per customer and period of unchanged country.

    ``derived`` holds enriched lines; their region isn't needed. Lines are first reduced to one country per
    customer and moment, that of the last line in source order that has one, before each customer's moments
    are compared. Periods leave no gap: each lasts until the next begins. Lines without a customer stand
    for many buyers and get a single row with the country of the last of them.
    """
    lines = derived.select("customer_id", "invoice_ts", "country", *ORDER_COLUMNS)
    known = lines.where(F.col("customer_id") != config.unknown_customer_id)
    position = F.when(F.col("country").isNotNull(), F.struct(*ORDER_COLUMNS))
    moments = known.groupBy("customer_id", "invoice_ts").agg(F.max_by("country", position).alias("country"))
    in_time = Window.partitionBy("customer_id").orderBy("invoice_ts")
    so_far, all_time = in_time.rowsBetween(Window.unboundedPreceding, 0), in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Before its first known country, a customer counts to that one.
    moments = moments.withColumn("country", F.coalesce(F.last("country", True).over(so_far), F.first("country", True).over(all_time)))
    unchanged = (F.row_number().over(in_time) > 1) & F.col("country").eqNullSafe(F.lag("country").over(in_time))
    periods = (moments.withColumn("unchanged", unchanged).where("NOT unchanged")
               .select("customer_id", "country", F.col("invoice_ts").alias("valid_from"), F.lead("invoice_ts").over(in_time).alias("valid_to")))
    unknown = keep_last(lines.where(F.col("customer_id") == config.unknown_customer_id), ["customer_id"], ORDER_COLUMNS, ["country"],
                        extra={"valid_from": F.min("invoice_ts"), "valid_to": F.lit(None).cast("timestamp")})
    rows = with_region(periods.unionByName(unknown), regions, config)
    kind = customer_type("customer_id", config.unknown_customer_id, config.unknown_customer_type, config.registered_customer_type)
    numbered = sequence_rows(rows.withColumn("customer_type", kind), ["customer_id", "valid_from"], "history_key", label="customer_history")
    return Numbered(numbered.df.select("history_key", "customer_id", "customer_type", "country", "region", "valid_from", "valid_to",
                                       F.col("valid_to").isNull().alias("is_current")), numbered.rows)


def customer_country_history(derived: DataFrame, regions: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each registered customer's countries, numbered by first appearance in source order.

    One row per customer and country, a missing country included, with its first and last line, line count
    and revenue. ``in_dimension`` marks the country of the customer's very last line.
    """
    place = F.struct(*ORDER_COLUMNS, "invoice_ts")
    countries = (derived.where(F.col("customer_id") != config.unknown_customer_id).groupBy("customer_id", "country")
                 .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("line_count"),
                      money(F.sum("gross_amount")).alias("revenue")))
    customer = Window.partitionBy("customer_id")
    numbered = countries.withColumns({"country_no": F.row_number().over(customer.orderBy("first")),
                                      "in_dimension": F.col("last") == F.max("last").over(customer)})
    ends = [F.col(f"{end}.{name}").alias(f"{end}_{name}") for end in ("first", "last") for name in (*ORDER_COLUMNS, "invoice_ts")]
    return with_region(numbered, regions, config).select("customer_id", "country_no", "country", "region", *ends, "line_count", "revenue", "in_dimension")
