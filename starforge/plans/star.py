"""Landing lines to the five star tables, in memory (publishing is ``sources.warehouse``)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, STAR_TABLES, StarConfig
from starforge.operators.keys import Numbered, number_in_partition_order, range_partitions
from starforge.plans import dimensions
from starforge.plans.enrich import derive_all_lines, region_table
from starforge.plans.fact import fact_sales


@dataclass
class Star:
    """The four dimensions and the fact, each with its row count, and the line counters
    observed while the landing lines were parsed."""

    dim_date: Numbered
    dim_time: Numbered
    dim_product: Numbered
    dim_customer: Numbered
    fact_sales: Numbered
    line_counts: dict[str, int] = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name).df for name in STAR_TABLES}

    def counts(self) -> dict[str, int]:
        return {name: getattr(self, name).rows for name in STAR_TABLES}


LINE_KEY = "_line_key"
_TIE = "_tie"
_BARRIER = "_barrier"


def build_star(landing: DataFrame, regions: DataFrame | None = None, config: StarConfig = DEFAULT_CONFIG) -> Star:
    """Stage and enrich the landing lines, then build four dimensions and the fact.

    The builders read the numbered lines with column pruning; a line's number is its fact key.
    """
    numbered, line_counts = numbered_lines(landing, config)
    star = build_star_from_enriched(numbered.df, region_table(landing.sparkSession, regions, config), config,
                                    line_key=LINE_KEY, lines=numbered.rows)
    star.line_counts = line_counts
    return star


def numbered_lines(landing: DataFrame, config: StarConfig = DEFAULT_CONFIG,
                   by: tuple[str, ...] = ()) -> tuple[Numbered, dict[str, int]]:
    """The dated lines without regions, numbered in source order (``LINE_KEY``), and the counters of all lines.

    The raw landing rows are range-partitioned on (src_file, src_line, a tie-break taken at
    the scan), so sampling the range bounds reads only raw key columns. Each range partition
    is then parsed once and sorted, undated lines are dropped, and the remaining lines
    are numbered in that order while they are written below the checkpoint folder, so a fact
    keyed by that number needs no second shuffle or write. The counters are observed on the way.

    ``by`` names landing columns that are ordered by before source order. They are kept, and so is ``_id_missing``.
    """
    order = [*by, "src_file", "src_line", _TIE]
    ranged = landing.withColumn(_TIE, F.monotonically_increasing_id()).repartitionByRange(
        range_partitions(landing), *order)
    # No join comes before the numbering: one that shuffles would undo the order. The
    # nondeterministic column then keeps the undated filter from being pushed back below the
    # shuffle (where it would parse the time twice); the filter references it so it stays.
    lines = (derive_all_lines(ranged, config, keep=(_TIE, *by)).sortWithinPartitions(*order)
             .withColumn(_BARRIER, F.monotonically_increasing_id()))
    dated = F.col("sale_date").isNotNull()
    obs = Observation()
    counted = lines.observe(
        obs,
        F.count(F.lit(1)).alias("landing_rows"),
        F.count_if(~dated).alias("undated_lines"),
        F.count_if(dated).alias("staged_lines"),
        F.count_if(dated & (F.col("is_cancelled") == 1)).alias("cancelled_lines"),
        F.count_if(dated & F.col("_id_missing")).alias("customer_ids_filled"),
    )
    kept = counted.where(dated & (F.col(_BARRIER) >= 0)).drop(_BARRIER, _TIE, *(() if by else ("_id_missing",)))
    numbered = number_in_partition_order(kept, LINE_KEY, label="enriched_lines")
    return numbered, {k: int(v) for k, v in obs.get.items()}


def build_star_from_enriched(enriched: DataFrame, regions: DataFrame, config: StarConfig = DEFAULT_CONFIG, *,
                             line_key: str | None = None, lines: int | None = None,
                             deciding: DataFrame | None = None) -> Star:
    """The four dimensions and the fact from already enriched lines and the country -> region table.

    ``line_key`` names a column already holding each line's 1..N position in source order
    (with ``lines`` its count); without it the fact is numbered here. ``deciding`` holds the
    ``dimensions.deciding_lines`` of these lines if they are known already.
    """
    def of(name: str) -> DataFrame:
        return enriched if deciding is None else deciding.where(F.col("dimension") == name)

    position = line_key if deciding is None else None
    # The four dimensions are independent Spark jobs; submitting them from parallel threads
    # lets the scheduler overlap their stages.
    with ThreadPoolExecutor(max_workers=4) as pool:
        d_date = pool.submit(dimensions.dim_date, of("dim_date"))
        d_time = pool.submit(dimensions.dim_time, of("dim_time"), config)
        d_product = pool.submit(dimensions.dim_product, of("dim_product"), config, position)
        d_customer = pool.submit(dimensions.dim_customer, of("dim_customer"), regions, config, position)
        d_date, d_time, d_product, d_customer = (f.result() for f in (d_date, d_time, d_product, d_customer))
    fact = fact_sales(enriched, d_date, d_time, d_product, d_customer, line_key=line_key, lines=lines)
    return Star(d_date, d_time, d_product, d_customer, fact)
