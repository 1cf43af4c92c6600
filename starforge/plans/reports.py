"""Sales reports over the star: totals by region, day part, product, calendar and customer.

Every function takes ``StarTables`` (built in memory or opened from the warehouse) and
returns a lazy DataFrame. Amounts are exact decimal sums of the non-null line amounts,
rounded half-up to two places once, at the end; counts are lines, repeats included.
Reports whose size has a fixed bound (calendar, regions, day parts, top lists) come ordered;
those that grow with the data (per customer, per product, per line) are left unordered, since
their key identifies each row and a global sort would only add a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, StarConfig
from starforge.functions.retail import money
from starforge.plans.rollup import Dim, count_rows, rollup, total
from starforge.plans.tables import StarTables


def cancelled() -> Column:
    return F.col("is_cancelled") == 1


def ordinary() -> Column:
    return F.col("is_cancelled") == 0


def _dim(star: StarTables, name: str, key: str, *cols: str) -> Dim:
    return Dim(star[name].select(key, *cols), key, star.rows(name))


def cancellation_summary(star: StarTables) -> DataFrame:
    """Per flag value: lines, total amount and mean absolute line amount."""
    fact = star["fact_sales"]
    return (
        fact.groupBy("is_cancelled")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            money(F.sum("gross_amount")).alias("total_amount"),
            money(F.avg(F.abs("gross_amount"))).alias("avg_abs_amount"),
        )
        .orderBy("is_cancelled")
    )


def sales_by_region(star: StarTables, limit: int | None = 10) -> DataFrame:
    """Top regions by revenue, cancellations included; a customer counts in its last region."""
    out = rollup(star["fact_sales"], [_dim(star, "dim_customer", "customer_key", "region")], ["region"],
                 [count_rows(), total("revenue", "gross_amount")])
    out = out.select("region", "line_count", money("revenue").alias("revenue"))
    out = out.orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc())
    return out.limit(limit) if limit else out


def sales_by_day_part(star: StarTables) -> DataFrame:
    """Lines and total per day part, busiest first."""
    out = rollup(star["fact_sales"], [_dim(star, "dim_time", "time_key", "day_part")], ["day_part"],
                 [count_rows(), total("total_amount", "gross_amount")])
    return (out.select("day_part", "line_count", money("total_amount").alias("total_amount"))
            .orderBy(F.col("line_count").desc(), F.col("day_part").asc()))


def top_products(star: StarTables, limit: int = 10) -> DataFrame:
    """Products with the highest revenue from ordinary lines."""
    fact = star["fact_sales"].where(ordinary())
    out = rollup(fact, [_dim(star, "dim_product", "product_key", "stock_code", "description")],
                 ["stock_code", "description"], [count_rows(), total("revenue", "gross_amount")])
    return (out.select("stock_code", "description", "line_count", money("revenue").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("stock_code").asc()).limit(limit))


def monthly_sales(star: StarTables) -> DataFrame:
    """Per calendar month: lines, cancelled lines, ordinary revenue, cancelled and net value."""
    out = rollup(star["fact_sales"], [_dim(star, "dim_date", "date_key", "year", "month")], ["year", "month"], [
        count_rows(), count_rows("cancelled_lines", cancelled()),
        total("gross_revenue", "gross_amount", ordinary()), total("cancelled_amount", "gross_amount", cancelled()),
        total("net_amount", "gross_amount"),
    ])
    return out.select("year", "month", "line_count", "cancelled_lines", money("gross_revenue").alias("gross_revenue"),
                      money("cancelled_amount").alias("cancelled_amount"),
                      money("net_amount").alias("net_amount")).orderBy("year", "month")


def daily_sales(star: StarTables) -> DataFrame:
    """Per sale date: lines, distinct invoices and total value."""
    # date_key and sale_date are one-to-one, so distinct invoices per key are per date.
    per_key = star["fact_sales"].groupBy("date_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.sum("gross_amount").alias("total_amount"),
    )
    dates = star["dim_date"].select("date_key", "sale_date")
    return (dates.join(per_key, "date_key", "left")
            .select("sale_date", F.coalesce("line_count", F.lit(0)).alias("line_count"),
                    F.coalesce("invoice_count", F.lit(0)).alias("invoice_count"),
                    money("total_amount").alias("total_amount"))
            .orderBy("sale_date"))


def sales_by_weekday(star: StarTables) -> DataFrame:
    out = rollup(star["fact_sales"], [_dim(star, "dim_date", "date_key", "day_name")], ["day_name"],
                 [count_rows(), total("total_amount", "gross_amount")])
    return out.select("day_name", "line_count", money("total_amount").alias("total_amount")).orderBy("day_name")


def sales_by_hour(star: StarTables) -> DataFrame:
    out = rollup(star["fact_sales"], [_dim(star, "dim_time", "time_key", "hour", "day_part")], ["hour", "day_part"],
                 [count_rows(), total("total_amount", "gross_amount")])
    return out.select("hour", "day_part", "line_count", money("total_amount").alias("total_amount")).orderBy("hour")


def region_monthly_revenue(star: StarTables) -> DataFrame:
    out = rollup(star["fact_sales"], [_dim(star, "dim_customer", "customer_key", "region"),
                                      _dim(star, "dim_date", "date_key", "year", "month")],
                 ["region", "year", "month"], [count_rows(), total("revenue", "gross_amount")])
    return (out.select("region", "year", "month", "line_count", money("revenue").alias("revenue"))
            .orderBy("region", "year", "month"))


def iso_week_sales(star: StarTables) -> DataFrame:
    """Per (calendar year, ISO week) as the date dimension labels them."""
    out = rollup(star["fact_sales"], [_dim(star, "dim_date", "date_key", "year", "iso_week")], ["year", "iso_week"],
                 [count_rows(), total("total_amount", "gross_amount")])
    return (out.select("year", "iso_week", "line_count", money("total_amount").alias("total_amount"))
            .orderBy("year", "iso_week"))


def sales_by_weekday_day_part(star: StarTables) -> DataFrame:
    out = rollup(star["fact_sales"], [_dim(star, "dim_date", "date_key", "day_name"),
                                      _dim(star, "dim_time", "time_key", "day_part")],
                 ["day_name", "day_part"], [count_rows(), total("total_amount", "gross_amount")])
    return (out.select("day_name", "day_part", "line_count", money("total_amount").alias("total_amount"))
            .orderBy("day_name", "day_part"))


def _per_customer(fact: DataFrame, **measures: Column) -> DataFrame:
    return fact.groupBy("customer_key").agg(*[c.alias(n) for n, c in measures.items()])


def customer_summary(star: StarTables) -> DataFrame:
    """Per customer (the unknown member included): lines, invoices, revenue, cancellations,
    first and last sale dates."""
    per_key = _per_customer(
        star["fact_sales"],
        line_count=F.count(F.lit(1)),
        invoice_count=F.count_distinct("invoice_no"),
        cancelled_lines=F.count_if(cancelled()),
        revenue=F.sum(F.when(ordinary(), F.col("gross_amount"))),
        # date keys follow date order, so the extreme keys are the extreme dates.
        first_key=F.min("date_key"),
        last_key=F.max("date_key"),
    )
    dates = star["dim_date"].select("date_key", "sale_date")
    first = dates.select(F.col("date_key").alias("first_key"), F.col("sale_date").alias("first_sale_date"))
    last = dates.select(F.col("date_key").alias("last_key"), F.col("sale_date").alias("last_sale_date"))
    customers = star["dim_customer"]
    joined = customers.join(per_key, "customer_key", "left")
    joined = joined.join(F.broadcast(first), "first_key", "left").join(F.broadcast(last), "last_key", "left")
    return joined.select(
        "customer_id", "customer_type", "country", "region",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("invoice_count", F.lit(0)).alias("invoice_count"),
        F.coalesce("cancelled_lines", F.lit(0)).alias("cancelled_lines"),
        money("revenue").alias("revenue"), "first_sale_date", "last_sale_date",
    )


def top_customers(star: StarTables, limit: int = 10, config: StarConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registered customers with the highest revenue from ordinary lines."""
    out = rollup(star["fact_sales"].where(ordinary()),
                 [_dim(star, "dim_customer", "customer_key", "customer_id", "country", "region")],
                 ["customer_id", "country", "region"], [count_rows(), total("revenue", "gross_amount")])
    return (out.where(F.col("customer_id") != config.unknown_customer_id)
            .select("customer_id", "country", "region", "line_count", money("revenue").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()).limit(limit))


def product_cancellations(star: StarTables) -> DataFrame:
    """Per product: lines sold, lines cancelled, the value cancelled and the cancelled share."""
    out = rollup(star["fact_sales"], [_dim(star, "dim_product", "product_key", "stock_code", "description")],
                 ["stock_code", "description"],
                 [count_rows(), count_rows("cancelled_lines", cancelled()),
                  total("cancelled_amount", "gross_amount", cancelled())])
    return out.select(
        "stock_code", "description", "line_count", "cancelled_lines",
        money("cancelled_amount").alias("cancelled_amount"),
        (F.col("cancelled_lines") / F.col("line_count")).cast("double").alias("cancel_share"),
    )


def customer_type_summary(star: StarTables) -> DataFrame:
    """Registered against unknown customers: customers, lines, cancellations, ordinary revenue."""
    per_key = _per_customer(star["fact_sales"], line_count=F.count(F.lit(1)),
                            cancelled_lines=F.count_if(cancelled()),
                            revenue=F.sum(F.when(ordinary(), F.col("gross_amount"))))
    joined = star["dim_customer"].select("customer_key", "customer_type").join(per_key, "customer_key", "inner")
    return (joined.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("line_count").alias("line_count"),
        F.sum("cancelled_lines").alias("cancelled_lines"),
        money(F.sum("revenue")).alias("revenue"),
    ).orderBy("customer_type"))


def top_products_by_quantity(star: StarTables, limit: int = 10) -> DataFrame:
    """Products with the most units sold on ordinary lines."""
    out = rollup(star["fact_sales"].where(ordinary()),
                 [_dim(star, "dim_product", "product_key", "stock_code", "description")],
                 ["stock_code", "description"],
                 [total("units", "quantity"), count_rows(), total("revenue", "gross_amount")])
    return (out.select("stock_code", "description", F.col("units").cast("decimal(38,3)").alias("units"),
                       "line_count", money("revenue").alias("revenue"))
            .orderBy(F.col("units").desc_nulls_last(), F.col("stock_code").asc()).limit(limit))


def sales_by_country(star: StarTables) -> DataFrame:
    """Per customer country as the customer dimension records it (null is one group)."""
    per_key = _per_customer(star["fact_sales"], line_count=F.count(F.lit(1)),
                            revenue=F.sum("gross_amount"))
    joined = star["dim_customer"].select("customer_key", "country", "region").join(per_key, "customer_key", "inner")
    return (joined.groupBy("country").agg(
        F.min("region").alias("region"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("line_count").alias("line_count"),
        money(F.sum("revenue")).alias("revenue"),
    ).orderBy("country"))


def top_products_per_region(star: StarTables, per_region: int = 3) -> DataFrame:
    """For each customer region, its products with the highest revenue from ordinary lines."""
    out = rollup(star["fact_sales"].where(ordinary()),
                 [_dim(star, "dim_customer", "customer_key", "region"),
                  _dim(star, "dim_product", "product_key", "stock_code")],
                 ["region", "stock_code"], [count_rows(), total("revenue", "gross_amount")])
    # Ties are those of the amounts as shown.
    ranked = out.withColumn("revenue", money("revenue")).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("region").orderBy(F.col("revenue").desc_nulls_last(),
                                                                 F.col("stock_code").asc())),
    )
    # A rank filter lets Spark cut each region to its top rows before the window's shuffle.
    return (ranked.where(F.col("rank") <= per_region)
            .select("region", "rank", "stock_code", "line_count", "revenue")
            .orderBy("region", "rank"))


def nonpositive_price_lines(star: StarTables) -> DataFrame:
    """Per stock code (null for lines without a product), lines priced at zero or below."""
    fact = star["fact_sales"].where(F.col("unit_price") <= 0)
    out = rollup(fact, [_dim(star, "dim_product", "product_key", "stock_code")], ["stock_code"], [
        count_rows("zero_lines", F.col("unit_price") == 0),
        count_rows("negative_lines", F.col("unit_price") < 0),
        total("total_amount", "gross_amount"),
    ], how="left")
    return out.select("stock_code", "zero_lines", "negative_lines", money("total_amount").alias("total_amount"))


def null_amount_lines(star: StarTables) -> DataFrame:
    """Fact lines whose amount is null, naming which of quantity and unit price is missing."""
    fact = star["fact_sales"].where(F.col("gross_amount").isNull())
    q, p = F.col("quantity").isNull(), F.col("unit_price").isNull()
    missing = F.when(q & p, "both").when(q, "quantity").otherwise("unit_price")
    return fact.select("sale_key", "invoice_no", "product_key", "customer_key", "quantity", "unit_price",
                       missing.alias("missing"))
