"""The four dimensions, each with a dense 1..N surrogate key on its natural key.

Date and time-of-day have fixed bounds (calendar days, 1,440 minutes), so they are ranked
with a single window after a distributed ``distinct``. Products and customers grow with
the data, so they are deduplicated with a map-side partial aggregate and numbered with the
range-partitioned ``sequence_rows``. Every dimension is written once below the checkpoint
folder, so later joins read a small, fixed table with known size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, StarConfig
from starforge.functions.calendar import calendar_columns, day_part
from starforge.operators.dedup import keep_last, last_rows
from starforge.operators.keys import Numbered, rank_small, sequence_rows
from starforge.plans.enrich import with_region
from starforge.plans.staging import ORDER_COLUMNS, PLACE, with_place
from starforge.session import materialize_counted

DIM_DATE_COLUMNS = ("date_key", "sale_date", "year", "quarter", "month", "month_name", "iso_week", "day", "day_name")
DIM_TIME_COLUMNS = ("time_key", "hour", "minute", "day_part")
DIM_PRODUCT_COLUMNS = ("product_key", "stock_code", "description")
DIM_CUSTOMER_COLUMNS = ("customer_key", "customer_id", "customer_type", "country", "region")


def _small(df: DataFrame, label: str) -> Numbered:
    stored, rows = materialize_counted(df, label)
    return Numbered(stored, rows)


def dim_date(enriched: DataFrame) -> Numbered:
    """One row per observed sale date (gaps are not filled), keyed by date order."""
    dates = enriched.select("sale_date").distinct()
    cal = dates.withColumns(calendar_columns("sale_date"))
    return _small(rank_small(cal, ["sale_date"], "date_key").select(*DIM_DATE_COLUMNS), "dim_date")


def dim_time(enriched: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> Numbered:
    """One row per observed (hour, minute), at most 1,440, with its day part."""
    minutes = enriched.select("hour", "minute").distinct()
    labelled = minutes.withColumn("day_part", day_part("hour", config.day_parts))
    return _small(rank_small(labelled, ["hour", "minute"], "time_key").select(*DIM_TIME_COLUMNS), "dim_time")


def last_lines(lines: DataFrame, key: str, position: str | None, by: tuple[str, ...] = ()) -> DataFrame:
    """The lines that ``keep_last`` needs to see: the last of each ``key`` (and ``by``) if ``position`` numbers them, else all."""
    return last_rows(lines, [*by, key], position, f"last_{key}") if position else lines


def last_product_lines(staged: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per non-null stock code: where its last staged line sits, how many lines it has, and whether any before the last had text.

    ``files`` lists the source files if they are known already.
    """
    placed, places = with_place(staged.where(F.col("stock_code").isNotNull()), files)
    last = placed.groupBy("stock_code").agg(
        F.max(PLACE).alias(PLACE), F.count(F.lit(1)).alias("line_count"), F.count("description").alias("_texts"),
        F.max(F.when(F.col("description").isNotNull(), F.col(PLACE))).alias("_last_text"))
    ends_with_text = F.when(F.col("_last_text") == F.col(PLACE), 1).otherwise(0)
    return places(last.withColumn("had_text", F.col("_texts") - ends_with_text > 0).drop("_texts", "_last_text"))


def dim_product(staged: DataFrame, config: StarConfig = DEFAULT_CONFIG, position: str | None = None) -> Numbered:
    """One row per stock code (exact, case-sensitive), with its last line's description.

    A null last description becomes the default label even if earlier lines had text.
    Keys follow the binary order of the codes. ``position`` names a column that numbers the lines in source order.
    """
    coded = last_lines(staged.where(F.col("stock_code").isNotNull()), "stock_code", position)
    last = keep_last(coded, ["stock_code"], ORDER_COLUMNS, ["description"]).select(
        "stock_code", F.coalesce("description", F.lit(config.missing_description)).alias("description")
    )
    numbered = sequence_rows(last, ["stock_code"], "product_key", label="dim_product")
    return Numbered(numbered.df.select(*DIM_PRODUCT_COLUMNS), numbered.rows)


def dim_customer(enriched: DataFrame, regions: DataFrame, config: StarConfig = DEFAULT_CONFIG, position: str | None = None) -> Numbered:
    """One row per customer id (anonymous lines share the unknown id), with its last line's
    type and country; keys follow the numeric order of the ids.

    The region is looked up once per customer. A country listed twice takes its first region by name.
    ``position`` names a column that numbers the lines in source order.
    """
    last = keep_last(last_lines(enriched, "customer_id", position), ["customer_id"], ORDER_COLUMNS, ["customer_type", "country"])
    once = regions.groupBy("country").agg(F.min("region").alias("region"))
    numbered = sequence_rows(with_region(last, once, config), ["customer_id"], "customer_key", label="dim_customer")
    return Numbered(numbered.df.select(*DIM_CUSTOMER_COLUMNS), numbered.rows)


def deciding_lines(enriched: DataFrame, position: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """The part of the lines that the dimensions depend on, labelled by ``dimension``.

    Dimensions built from the deciding lines of several sets of lines together equal those built from all their
    lines, so a set needs to be read only once. They hold one row per date, minute, product and customer.
    ``position`` names a column that numbers the lines in source order, ``by`` those that tell the sets apart.
    """
    coded = last_lines(enriched.where(F.col("stock_code").isNotNull()), "stock_code", position, by)
    products = keep_last(coded, [*by, "stock_code"], ORDER_COLUMNS, ["description", *ORDER_COLUMNS])
    customers = keep_last(last_lines(enriched, "customer_id", position, by), [*by, "customer_id"], ORDER_COLUMNS,
                          ["customer_type", "country", *ORDER_COLUMNS])
    parts = {"dim_date": enriched.select(*by, "sale_date").distinct(), "dim_time": enriched.select(*by, "hour", "minute").distinct(),
             "dim_product": products, "dim_customer": customers}
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [part.withColumn("dimension", F.lit(name)) for name, part in parts.items()])
