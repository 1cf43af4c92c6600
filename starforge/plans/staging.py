"""Staging: landing text to typed, dated invoice lines, plus audits of the parsing rules.

Everything here is one narrow ``select`` (and ``where``) over the landing scan, so it fuses
into the scan's stage; only the audits aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from starforge.config import DEFAULT_CONFIG, PRICE_TYPE, QUANTITY_TYPE, SOURCE_COLUMNS, StarConfig
from starforge.functions.parsing import (
    is_null_or_token,
    null_if_token,
    parse_decimal,
    parse_wallclock,
    parse_whole_number,
    wallclock_to_timestamp,
)
from starforge.functions.retail import customer_type, fill_customer_id
from starforge.operators.keys import sequence_rows
from starforge.operators.lookup import lookup

# Landing lines as they arrive: file, 1-based row, arrival time, then the source fields as text.
LANDING_SCHEMA = StructType(
    [
        StructField("src_file", StringType()),
        StructField("src_line", LongType()),
        StructField("landed_at", TimestampNTZType()),
    ]
    + [StructField(name, StringType()) for name in SOURCE_COLUMNS]
)

ORDER_COLUMNS = ("src_file", "src_line")

STAGED_COLUMNS = (
    "src_file", "src_line", "invoice_no", "stock_code", "description", "quantity",
    "invoice_ts", "unit_price", "customer_id", "country",
)

WALLCLOCK = "_wallclock"
PLACE = "_place"
# Bits of a place that hold the line within its file.
LINE_BITS = 40


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail before any work when a required column is absent, naming every missing one."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"landing table is missing required column(s): {', '.join(missing)}")


def typed_columns(config: StarConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The staged value of every source field, as expressions over the landing columns."""
    text = {name: null_if_token(F.col(name), config.null_tokens) for name in SOURCE_COLUMNS}
    wallclock = parse_wallclock(text["InvoiceDate"])
    return {
        "invoice_no": text["InvoiceNo"],
        "stock_code": text["StockCode"],
        "description": text["Description"],
        "quantity": parse_decimal(text["Quantity"], QUANTITY_TYPE.precision, QUANTITY_TYPE.scale),
        "invoice_ts": wallclock_to_timestamp(wallclock),
        "unit_price": parse_decimal(text["UnitPrice"], PRICE_TYPE.precision, PRICE_TYPE.scale),
        "customer_id": parse_whole_number(text["CustomerID"]),
        "country": text["Country"],
        WALLCLOCK: wallclock,
    }


def typed_lines(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every landing line typed, undated ones included (their wall-clock time is null).

    ``keep`` names further landing columns to pass through unchanged.
    """
    require_columns(landing, ORDER_COLUMNS + SOURCE_COLUMNS)
    typed = typed_columns(config)
    return landing.select(
        "src_file", "src_line", *[typed[c].alias(c) for c in STAGED_COLUMNS[2:]], typed[WALLCLOCK].alias(WALLCLOCK),
        *keep,
    )


def stage_with_wallclock(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Staged lines plus the zone-free wall-clock time they were parsed to.

    In batch plans the filter references a nondeterministic column of the typed projection,
    so the optimizer cannot push it below that projection and inline (re-run) the time
    parser. Streaming plans do not allow that column and filter directly.
    """
    typed = typed_lines(landing, config)
    if landing.isStreaming:
        return typed.where(F.col(WALLCLOCK).isNotNull())
    barrier = "_stage_barrier"
    typed = typed.withColumn(barrier, F.monotonically_increasing_id())
    return typed.where(F.col(WALLCLOCK).isNotNull() & (F.col(barrier) >= 0)).drop(barrier)


def stage_lines(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type the landing lines and drop those without a usable invoice time.

    Null tokens become null; numbers and times parse leniently (bad text is null, the line
    stays); only undated lines are removed. Repeated lines are all kept.
    """
    return stage_with_wallclock(landing, config).drop(WALLCLOCK)


def with_place(lines: DataFrame, files: DataFrame | None = None) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``lines`` with ``PLACE``, a number that follows source order, and a function that turns places back into
    ``src_file`` and ``src_line``.

    Spark aggregates numbers in a hash table, but sorts all rows of a task to aggregate file names.
    ``files`` lists the files (``src_file``, repeats allowed) if that is cheaper to read than the lines.
    """
    names = (lines if files is None else files).select("src_file").distinct()
    numbered = sequence_rows(names, ["src_file"], "_file", label="source_files")
    placed = lookup(lines, numbered.df, "src_file", rows=numbered.rows).withColumn(
        PLACE, F.shiftleft(F.coalesce("_file", F.lit(0)), LINE_BITS) + F.coalesce("src_line", F.lit(0))).drop("_file")

    def places(found: DataFrame) -> DataFrame:
        split = found.withColumns({"_file": F.shiftright(PLACE, LINE_BITS), "src_line": F.col(PLACE).bitwiseAND((1 << LINE_BITS) - 1)})
        return lookup(split, numbered.df, "_file", rows=numbered.rows).drop("_file")

    return placed, places


def undated_lines(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """The landing rows staging drops, raw text kept, with why: 'missing' or 'unparseable'."""
    require_columns(landing, ORDER_COLUMNS + SOURCE_COLUMNS)
    typed = typed_columns(config)
    raw_date = F.col("InvoiceDate")
    reason = F.when(is_null_or_token(raw_date, config.null_tokens), F.lit("missing")).otherwise(F.lit("unparseable"))
    keep = [c for c in LANDING_SCHEMA.fieldNames() if c in landing.columns]
    return landing.where(typed[WALLCLOCK].isNull()).select(*keep, reason.alias("reason"))


def staged_date_range(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earliest and latest staged invoice time, with staged and dropped line counts (one row)."""
    typed = typed_columns(config)
    ts = typed["invoice_ts"]
    dated = typed[WALLCLOCK].isNotNull()
    return landing.agg(
        F.min(ts).alias("min_invoice_ts"),
        F.max(ts).alias("max_invoice_ts"),
        F.count_if(dated).alias("staged_lines"),
        F.count_if(~dated).alias("undated_lines"),
    )


def _parse_audit(landing: DataFrame, source: str, text_name: str, value_name: str, value: Column) -> DataFrame:
    # Group on the raw text first (one partial aggregate), then parse once per distinct text.
    counted = landing.groupBy(F.col(source).alias(text_name)).agg(F.count(F.lit(1)).alias("line_count"))
    return counted.select(text_name, value.alias(value_name), "line_count")


def parse_invoice_dates(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each distinct InvoiceDate text parses, with its landing line count."""
    t = "invoice_date_text"
    return _parse_audit(landing, "InvoiceDate", t, "invoice_ts",
                        wallclock_to_timestamp(parse_wallclock(null_if_token(F.col(t), config.null_tokens))))


def parse_quantities(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each distinct Quantity text parses to decimal(12,3), with its landing line count."""
    t = "quantity_text"
    return _parse_audit(landing, "Quantity", t, "quantity",
                        parse_decimal(null_if_token(F.col(t), config.null_tokens),
                                      QUANTITY_TYPE.precision, QUANTITY_TYPE.scale))


def parse_unit_prices(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each distinct UnitPrice text parses to decimal(14,4), with its landing line count."""
    t = "unit_price_text"
    return _parse_audit(landing, "UnitPrice", t, "unit_price",
                        parse_decimal(null_if_token(F.col(t), config.null_tokens),
                                      PRICE_TYPE.precision, PRICE_TYPE.scale))


def parse_customer_ids(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """The customer id and type each distinct CustomerID text ends up as, with its line count."""
    t = "customer_id_text"
    counted = landing.groupBy(F.col("CustomerID").alias(t)).agg(F.count(F.lit(1)).alias("line_count"))
    cid = fill_customer_id(parse_whole_number(null_if_token(F.col(t), config.null_tokens)), config.unknown_customer_id)
    return counted.select(
        t,
        cid.alias("customer_id"),
        customer_type(cid, config.unknown_customer_id, config.unknown_customer_type,
                      config.registered_customer_type).alias("customer_type"),
        "line_count",
    )


def landing_null_profile(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per source field: rows, missing values, and values present that still fail to parse.

    All 17 counters come from a single aggregate pass over the landing table.
    """
    typed = typed_columns(config)
    parsed = {"Quantity": typed["quantity"], "InvoiceDate": typed[WALLCLOCK],
              "UnitPrice": typed["unit_price"], "CustomerID": typed["customer_id"]}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in SOURCE_COLUMNS:
        missing = is_null_or_token(F.col(name), config.null_tokens)
        aggs.append(F.count_if(missing).alias(f"n_{name}"))
        bad = (~missing & parsed[name].isNull()) if name in parsed else F.lit(False)
        aggs.append(F.count_if(bad).alias(f"u_{name}"))
    counts = landing.agg(*aggs)
    stack = ", ".join(f"'{n}', `n_{n}`, `u_{n}`" for n in SOURCE_COLUMNS)
    return counts.selectExpr(
        f"stack({len(SOURCE_COLUMNS)}, {stack}) AS (column_name, null_count, unparseable_count)", "rows"
    ).select("column_name", "rows", "null_count", "unparseable_count")


def landing_file_summary(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per landed file: arrival time, rows, undated rows, invoices and invoice time range."""
    typed = typed_columns(config)
    ts = typed["invoice_ts"]
    return landing.groupBy("src_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(typed[WALLCLOCK].isNull()).alias("undated_rows"),
        F.count_distinct(typed["invoice_no"]).alias("invoice_count"),
        F.min(ts).alias("min_invoice_ts"),
        F.max(ts).alias("max_invoice_ts"),
    )


def batch_date(src_file: Column) -> Column:
    """The business day of a landed file, from its ``.../YYYY-MM-DD/...`` folder name."""
    return F.try_to_date(F.regexp_extract(src_file, r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 2), "yyyy-MM-dd")


def late_arrivals(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per landed file: its business day, how many dated lines carry an earlier invoice date,
    the largest such lag in days, and how many days after its business day the file landed."""
    typed = typed_columns(config)
    day = batch_date(F.col("src_file"))
    sale = F.to_date(typed[WALLCLOCK])
    late = F.col("sale_date") < F.col("batch_date")
    return landing.select("src_file", "landed_at", day.alias("batch_date"), sale.alias("sale_date")).groupBy(
        "src_file", "batch_date").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.col("sale_date")).alias("dated_lines"),
        F.count_if(late).alias("late_lines"),
        F.max(F.when(late, F.datediff("batch_date", "sale_date"))).alias("max_lag_days"),
        F.datediff(F.to_date(F.min("landed_at")), F.col("batch_date")).alias("landed_after_days"),
    ).select("src_file", "batch_date", "landed_at", "dated_lines", "late_lines", "max_lag_days", "landed_after_days")


def landing_repeats(landing: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct line numbers, rows that repeat an earlier copy, and
    whether every line arrived at least twice (a file loaded twice)."""
    per_line = landing.groupBy("src_file", "src_line").agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("src_file").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        (F.min("copies") >= 2).alias("loaded_twice"),
    )
