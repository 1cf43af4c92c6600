"""The sales fact: one row per dated line, natural keys swapped for surrogate keys.

The four lookups are many-to-one left joins, so no line is lost or repeated. Date and
time dimensions are bounded and always broadcast; product and customer are broadcast
only while their known row counts stay under the limit, otherwise they are sort-merge
joined (adaptive execution splits the hot customer keys such as the anonymous member).
The fact key follows source order through ``sequence_rows``; a unique tie-break column,
taken at the scan, lets range partitioning split even a group of identical repeated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import Numbered, sequence_rows
from starforge.operators.lookup import lookup

FACT_COLUMNS = (
    "sale_key", "invoice_no", "date_key", "time_key", "product_key", "customer_key",
    "quantity", "unit_price", "gross_amount", "is_cancelled",
)

_TIE = "_tie"


def fact_sales(
    enriched: DataFrame,
    dim_date: Numbered,
    dim_time: Numbered,
    dim_product: Numbered,
    dim_customer: Numbered,
    *,
    line_key: str | None = None,
    lines: int | None = None,
) -> Numbered:
    """Build the fact from enriched lines and the four numbered dimensions.

    When ``line_key`` names a column that already numbers the lines 1..N in source order
    (``lines`` of them), it becomes the sale key and the fact is four lookups; otherwise the
    lines are numbered here.
    """
    cols = ["src_file", "src_line", "invoice_no", "sale_date", "hour", "minute", "stock_code",
            "customer_id", "quantity", "unit_price", "gross_amount", "is_cancelled"]
    if line_key:
        base = enriched.select(*cols, F.col(line_key).alias("sale_key"))
    else:
        base = enriched.select(*cols).withColumn(_TIE, F.monotonically_increasing_id())
    keyed = lookup(base, dim_date.df.select("sale_date", "date_key"), "sale_date", rows=dim_date.rows)
    keyed = lookup(keyed, dim_time.df.select("hour", "minute", "time_key"), ["hour", "minute"], rows=dim_time.rows)
    keyed = lookup(keyed, dim_product.df.select("stock_code", "product_key"), "stock_code", rows=dim_product.rows)
    keyed = lookup(keyed, dim_customer.df.select("customer_id", "customer_key"), "customer_id",
                   rows=dim_customer.rows)
    if line_key:
        return Numbered(keyed.select(*FACT_COLUMNS), lines if lines is not None else keyed.count())
    numbered = sequence_rows(keyed, ["src_file", "src_line", _TIE], "sale_key", label="fact_sales")
    return Numbered(numbered.df.select(*FACT_COLUMNS), numbered.rows)
