"""Integrity checks, reconciliations, the post-load validation suite and run metrics.

Each check is a lazy DataFrame whose size is fixed by construction (one row per table or
key, or a short top list), so the suite can run every check as its own action.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, STAR_TABLES, TABLE_LABELS, StarConfig
from starforge.functions.retail import money
from starforge.operators.lookup import lookup
from starforge.plans import reports
from starforge.plans.rollup import Dim, count_rows, rollup, total
from starforge.plans.staging import WALLCLOCK, typed_columns
from starforge.plans.tables import StarTables
from starforge.session import broadcast_row_limit

FOREIGN_KEYS = (("date_key", "dim_date"), ("time_key", "dim_time"),
                ("product_key", "dim_product"), ("customer_key", "dim_customer"))
NATURAL_KEYS = {"dim_date": ("date_key", ["sale_date"]), "dim_time": ("time_key", ["hour", "minute"]),
                "dim_product": ("product_key", ["stock_code"]), "dim_customer": ("customer_key", ["customer_id"])}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_counts(star: StarTables) -> DataFrame:
    """Row count of each star table, under its report label."""
    return _union([
        star[name].agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(TABLE_LABELS[name]).alias("table_name"), "row_count")
        for name in STAR_TABLES
    ])


def null_foreign_keys(star: StarTables) -> DataFrame:
    """How many fact rows have a null in each foreign key (one row; zeros on an empty fact)."""
    fact = star["fact_sales"]
    return fact.agg(*[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k, _ in FOREIGN_KEYS])


def _consistency(fact: DataFrame) -> dict[str, F.Column]:
    product = F.col("quantity") * F.col("unit_price")
    return {
        "recomputed": money(product),
        "difference": money(F.col("gross_amount") - product, 4),
    }


def measure_consistency(star: StarTables, limit: int | None = 10) -> DataFrame:
    """Stored amount against quantity times unit price, for the first ``limit`` fact keys."""
    fact = star["fact_sales"]
    cols = _consistency(fact)
    rows = fact.orderBy("sale_key")
    if limit is not None:
        rows = rows.limit(limit)
    return rows.select("invoice_no", "quantity", "unit_price", "gross_amount",
                       cols["recomputed"].alias("recomputed"), cols["difference"].alias("difference"))


def measure_consistency_all(star: StarTables) -> DataFrame:
    """The same comparison over every fact line."""
    fact = star["fact_sales"]
    cols = _consistency(fact)
    return fact.select("sale_key", "invoice_no", "quantity", "unit_price", "gross_amount",
                       cols["recomputed"].alias("recomputed"), cols["difference"].alias("difference"))


def orphan_foreign_keys(star: StarTables) -> DataFrame:
    """Per foreign key: fact rows whose non-null key has no dimension row, and null keys.

    A dimension small enough to broadcast is joined to the fact directly; a larger one is
    joined to the fact's per-key row counts, so the fact itself is never shuffled.
    """
    fact = star["fact_sales"]
    limit = broadcast_row_limit(fact.sparkSession)
    frames = []
    for key, dim in FOREIGN_KEYS:
        hits = star[dim].select(key, F.lit(True).alias("_hit"))
        rows = star.rows(dim)
        if rows is not None and rows <= limit:
            keyed = fact.select(key, F.lit(1).alias("_n")).join(F.broadcast(hits), key, "left")
        else:
            counted = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            keyed = lookup(counted, hits, key, rows=rows)
        frames.append(keyed.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & F.col("_hit").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("orphan_rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        ).select(F.lit(key).alias("key_name"), "orphan_rows", "null_rows"))
    return _union(frames)


def dimension_key_check(star: StarTables) -> DataFrame:
    """Per dimension: rows, key range, distinct keys and distinct natural keys."""
    frames = []
    for name, (key, natural) in NATURAL_KEYS.items():
        frames.append(star[name].agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(key).cast("bigint").alias("min_key"),
            F.max(key).cast("bigint").alias("max_key"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
            F.count_distinct(F.struct(*natural)).alias("distinct_natural_keys"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return _union(frames)


def _single_row(parts: dict[str, DataFrame]) -> DataFrame:
    """Combine one-row aggregates into one row without a cross join: label, union, pivot."""
    cols = sorted({c for df in parts.values() for c in df.columns})
    labelled = []
    for label, df in parts.items():
        filled = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols])
        labelled.append(filled.withColumn("_part", F.lit(label)))
    stacked = _union(labelled)
    return stacked.agg(*[F.max(F.when(F.col("_part") == label, F.col(c))).alias(c)
                         for label, df in parts.items() for c in df.columns])


def fact_matches_staged(landing: DataFrame, star: StarTables, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: landing, undated, staged and fact rows, fact key range, and whether all agree."""
    dated = typed_columns(config)[WALLCLOCK].isNotNull()
    lines = landing.agg(F.count(F.lit(1)).alias("landing_rows"), F.count_if(~dated).alias("undated_lines"),
                        F.count_if(dated).alias("staged_lines"))
    fact = star["fact_sales"].agg(F.count(F.lit(1)).alias("fact_rows"),
                                  F.min("sale_key").cast("bigint").alias("min_sale_key"),
                                  F.max("sale_key").cast("bigint").alias("max_sale_key"))
    row = _single_row({"lines": lines, "fact": fact})
    ok = ((F.col("fact_rows") == F.col("staged_lines"))
          & (F.col("staged_lines") + F.col("undated_lines") == F.col("landing_rows"))
          & (((F.col("fact_rows") == 0) & F.col("min_sale_key").isNull())
             | ((F.col("min_sale_key") == 1) & (F.col("max_sale_key") == F.col("fact_rows")))))
    return row.select("landing_rows", "undated_lines", "staged_lines", "fact_rows", "min_sale_key", "max_sale_key",
                      F.coalesce(ok, F.lit(False)).alias("ok"))


def report_totals_agree(star: StarTables) -> DataFrame:
    """One row: the fact's lines and amount against those of three reports' groups."""
    fact = star["fact_sales"]
    totals = {"fact": fact.agg(F.count(F.lit(1)).alias("lines"), F.sum("gross_amount").alias("amount"))}
    measures = [count_rows("n"), total("s", "gross_amount")]
    groups = {
        "cancel": fact.groupBy("is_cancelled").agg(F.count(F.lit(1)).alias("n"), F.sum("gross_amount").alias("s")),
        "region": rollup(fact, [Dim(star["dim_customer"].select("customer_key", "region"), "customer_key",
                                    star.rows("dim_customer"))], ["region"], measures),
        "day_part": rollup(fact, [Dim(star["dim_time"].select("time_key", "day_part"), "time_key",
                                      star.rows("dim_time"))], ["day_part"], measures),
    }
    for label, g in groups.items():
        totals[label] = g.agg(F.sum("n").alias("lines"), F.sum("s").alias("amount"))
    parts = {label: df.select(F.col("lines").alias(f"{label}_lines"), F.col("amount").alias(f"{label}_amount"))
             for label, df in totals.items()}
    row = _single_row(parts)
    fact_lines = F.coalesce(F.col("fact_lines"), F.lit(0))
    lines_agree = reduce(lambda a, b: a & b, [F.coalesce(F.col(f"{g}_lines"), F.lit(0)) == fact_lines for g in groups])
    amounts_agree = reduce(lambda a, b: a & b,
                           [F.col(f"{g}_amount").eqNullSafe(F.col("fact_amount")) for g in groups])
    return row.select(
        fact_lines.alias("fact_lines"), money("fact_amount").alias("fact_total"),
        money("cancel_amount").alias("by_cancellation_total"), money("region_amount").alias("by_region_total"),
        money("day_part_amount").alias("by_day_part_total"),
        lines_agree.alias("lines_agree"), amounts_agree.alias("amounts_agree"),
    )


# The post-load checks and reports, in the order the suite runs them.
VALIDATION_CHECKS: tuple[tuple[str, Callable[[StarTables], DataFrame]], ...] = (
    ("table_counts", table_counts),
    ("null_foreign_keys", null_foreign_keys),
    ("measure_consistency", measure_consistency),
    ("cancellation_summary", reports.cancellation_summary),
    ("sales_by_region", reports.sales_by_region),
    ("sales_by_day_part", reports.sales_by_day_part),
    ("top_products", reports.top_products),
)

SUITE_SCHEMA = "check_name string, status string, row_count bigint, error string"


RESULTS_SCHEMA = "check_no int, check_name string, row_no int, column_no int, column_name string, value string"


def run_suite(spark: SparkSession, star: StarTables,
              checks: Sequence[tuple[str, Callable[[StarTables], DataFrame]]] = VALIDATION_CHECKS) -> tuple[DataFrame, DataFrame]:
    """(outcomes, results): each check run in order, as its own action; after a failure the rest still run.

    A check's few result rows are fetched, not only counted: for a count the optimizer would leave
    out the sums and tests that the check is there for. The results of all checks, which differ in their
    columns, are one table with a row per cell.
    """
    outcomes, cells = [], []
    for check_no, (name, check) in enumerate(checks, 1):
        try:
            found = check(star)
            rows = found.collect()
            outcomes.append((name, "ok", len(rows), None))
            cells += [(check_no, name, row_no, column_no, column, _cell_text(value)) for row_no, row in enumerate(rows, 1)
                      for column_no, (column, value) in enumerate(zip(found.columns, row), 1)]
        except Exception as err:  # every failure becomes a reported outcome
            message = str(err).strip().splitlines()[0] if str(err).strip() else type(err).__name__
            outcomes.append((name, "error", None, message))
    return spark.createDataFrame(outcomes, SUITE_SCHEMA), spark.createDataFrame(cells, RESULTS_SCHEMA)


def _cell_text(value: object) -> str | None:
    """Decimals with all their places and no exponent, anything else as it prints."""
    return None if value is None else format(value, "f") if isinstance(value, Decimal) else str(value)


def run_checks(spark: SparkSession, star: StarTables,
               checks: Sequence[tuple[str, Callable[[StarTables], DataFrame]]] = VALIDATION_CHECKS) -> DataFrame:
    """The outcomes of ``run_suite``: one row per check."""
    return run_suite(spark, star, checks)[0]


METRIC_NAMES = (
    ("landing", "rows", "landing_rows"), ("staging", "undated_dropped", "undated_lines"),
    ("staging", "rows", "staged_lines"), ("enrich", "cancelled_lines", "cancelled_lines"),
    ("enrich", "customer_ids_filled", "customer_ids_filled"),
)


def observed_run_metrics(spark: SparkSession, line_counts: dict[str, int], star: StarTables) -> DataFrame:
    """The refresh's counters from the line counts observed while parsing, the stored
    table sizes, and one small aggregate of the fact's null keys."""
    lines = [(stage, metric, int(line_counts[key])) for stage, metric, key in METRIC_NAMES]
    sizes = [(name, "rows", int(star.rows(name))) for name in STAR_TABLES]
    head = spark.createDataFrame(lines + sizes, "stage string, metric string, value bigint")
    nulls = null_foreign_keys(star).selectExpr(
        "stack(4, 'null_date_key', null_date_key, 'null_time_key', null_time_key, "
        "'null_product_key', null_product_key, 'null_customer_key', null_customer_key) AS (metric, value)"
    ).select(F.lit("fact_sales").alias("stage"), "metric", F.col("value").cast("bigint").alias("value"))
    return head.unionByName(nulls)


def run_metrics(landing: DataFrame, star: StarTables, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """The refresh's counters as (stage, metric, value): one pass over the landing lines plus
    the star's table sizes and null keys."""
    typed = typed_columns(config)
    dated = typed[WALLCLOCK].isNotNull()
    line_stats = landing.agg(
        F.count(F.lit(1)).alias("landing_rows"),
        F.count_if(~dated).alias("undated"),
        F.count_if(dated).alias("staged"),
        F.count_if(dated & F.coalesce(typed["invoice_no"].startswith(config.cancel_prefix), F.lit(False)))
        .alias("cancelled"),
        F.count_if(dated & typed["customer_id"].isNull()).alias("filled"),
    ).selectExpr(
        "stack(5, 'landing', 'rows', landing_rows, 'staging', 'undated_dropped', undated, "
        "'staging', 'rows', staged, 'enrich', 'cancelled_lines', cancelled, "
        "'enrich', 'customer_ids_filled', filled) AS (stage, metric, value)"
    )
    sizes = [star[name].agg(F.count(F.lit(1)).alias("value"))
             .select(F.lit(name).alias("stage"), F.lit("rows").alias("metric"), "value") for name in STAR_TABLES]
    nulls = null_foreign_keys(star).selectExpr(
        "stack(4, 'null_date_key', null_date_key, 'null_time_key', null_time_key, "
        "'null_product_key', null_product_key, 'null_customer_key', null_customer_key) AS (metric, value)"
    ).select(F.lit("fact_sales").alias("stage"), "metric", "value")
    return _union([line_stats, *sizes, nulls]).select("stage", "metric", F.col("value").cast("bigint").alias("value"))
