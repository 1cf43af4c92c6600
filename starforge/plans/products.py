"""Products over time: their usual wording, what moved revenue, lines out of proportion, and demand ahead.

A product can hold a large share of all lines, so lines are added up per product and value, month or week
before anything is brought together; what then remains of one product is bounded by its texts, values or weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.config import DEFAULT_CONFIG, PRICE_TYPE, QUANTITY_TYPE, StarConfig
from starforge.functions.retail import money
from starforge.operators.lookup import lookup
from starforge.plans.staging import PLACE, with_place
from starforge.plans.tables import StarTables
from starforge.session import materialize

PRICE_FACTOR = 10
QUANTITY_FACTOR = 100
SMOOTHING_WEIGHTS = tuple(i / 10 for i in range(1, 10))


def wording(text: Column) -> Column:
    """``text`` in composed Unicode form and upper case, each run of white space as one space, none at the ends."""
    def composed(c: Column) -> Column:
        # From the Unicode library that Spark ships for its collations.
        return F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))

    return F.trim(F.regexp_replace(composed(F.upper(composed(text))), r"(?U)\s+", " "))


def product_catalog(staged: DataFrame, star: StarTables, config: StarConfig = DEFAULT_CONFIG,
                    files: DataFrame | None = None) -> DataFrame:
    """Each stock code with the wording that most of its lines use, beside the last one that the dimension keeps.

    Of equally frequent wordings the one seen last in source order counts. Each distinct text is
    normalised once, however many lines repeat it. ``files`` lists the source files if they are known already.
    """
    placed, _ = with_place(staged.where(F.col("stock_code").isNotNull()), files)
    texts = (placed.groupBy("stock_code", F.coalesce("description", F.lit("")).alias("text"))
             .agg(F.count(F.lit(1)).alias("lines"), F.max(PLACE).alias("last")))
    wordings = (texts.withColumn("wording", wording(F.col("text"))).withColumn("wording", F.nullif("wording", F.lit("")))
                .groupBy("stock_code", "wording").agg(F.sum("lines").alias("lines"), F.max("last").alias("last")))
    rank = F.when(F.col("wording").isNotNull(), F.struct("lines", "last", "wording"))
    codes = wordings.groupBy("stock_code").agg(F.max(rank).alias("best"), F.count("wording").alias("wordings"), F.sum("lines").alias("line_count"))
    last = star["dim_product"].select("stock_code", F.col("description").alias("last_description"))
    return (lookup(codes, last, "stock_code", rows=star.rows("dim_product"))
            .select("stock_code", F.coalesce("best.wording", F.lit(config.missing_description)).alias("description"), "wordings", "line_count",
                    F.coalesce("best.lines", F.lit(0)).alias("agreeing_lines"), "last_description"))


def revenue_change_drivers(star: StarTables) -> DataFrame:
    """Each month's change in revenue, split into units sold, prices, and products taken up or dropped.

    Lines without a product count as one more product. Months without sales get a row as well.
    """
    months = star["dim_date"].select("date_key", F.trunc("sale_date", "month").alias("month_start"))
    sales = star["fact_sales"].where("is_cancelled = 0 AND quantity > 0 AND gross_amount IS NOT NULL")
    monthly = materialize(lookup(sales, months, "date_key", rows=star.rows("dim_date")).groupBy("product_key", "month_start")
                          .agg(F.sum("quantity").alias("units"), F.sum("gross_amount").alias("revenue")), "monthly_products")
    # A month's figures are also the previous ones of the month that follows.
    following = monthly.select("product_key", F.add_months("month_start", 1).alias("month_start"),
                               F.col("units").alias("old_units"), F.col("revenue").alias("old_revenue"))
    both = (monthly.unionByName(following, allowMissingColumns=True).groupBy("product_key", "month_start")
            .agg(*[F.max(c).alias(c) for c in ("units", "revenue", "old_units", "old_revenue")]))
    units, revenue, old_units, old_revenue = (F.col(c).cast("double") for c in ("units", "revenue", "old_units", "old_revenue"))
    old_price = old_revenue / old_units
    # A product absent from either month has nulls here, which the sums pass over.
    effects = {"volume_effect": F.sum((units - old_units) * old_price), "price_effect": F.sum((revenue / units - old_price) * units),
               "added_effect": F.sum(F.when(F.col("old_units").isNull(), F.col("revenue"))).cast("double"),
               "dropped_effect": F.sum(F.when(F.col("units").isNull(), -F.col("old_revenue"))).cast("double")}
    changes = both.groupBy("month_start").agg(money(F.sum("revenue")).alias("revenue"), money(F.sum("old_revenue")).alias("previous_revenue"),
                                              *[e.alias(name) for name, e in effects.items()])
    span = monthly.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last")).where("first < last")
    calendar = span.select(F.explode(F.sequence(F.add_months("first", 1), "last", F.expr("interval 1 month"))).alias("month_start"))
    nothing = {name: F.coalesce(name, F.lit(0).cast(changes.schema[name].dataType)) for name in ("revenue", "previous_revenue", *effects)}
    return calendar.join(changes, "month_start", "left").withColumns(nothing).select("month_start", *nothing)


def _usual_values(lines: DataFrame) -> DataFrame:
    """Per product the median price and quantity above zero, the lower middle one of an even number.

    Equal values are counted first, so only a product's distinct values are put in order.
    """
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).cast(PRICE_TYPE).alias("value")) for name in ("unit_price", "quantity")])
    counted = (lines.select("product_key", F.explode(values).alias("v")).select("product_key", "v.*").where("value > 0")
               .groupBy("product_key", "measure", "value").agg(F.count(F.lit(1)).alias("lines")))
    product = Window.partitionBy("product_key", "measure")
    middle = (counted.withColumns({"up_to": F.sum("lines").over(product.orderBy("value")), "all": F.sum("lines").over(product)})
              .where(F.col("up_to") * 2 >= F.col("all")))
    return middle.groupBy("product_key").agg(
        F.min(F.when(F.col("measure") == "unit_price", F.col("value"))).alias("usual_price"),
        F.min(F.when(F.col("measure") == "quantity", F.col("value"))).cast(QUANTITY_TYPE).alias("usual_quantity"))


def unusual_lines(star: StarTables, price_factor: int = PRICE_FACTOR, quantity_factor: int = QUANTITY_FACTOR) -> DataFrame:
    """Fact lines whose price or quantity is out of proportion to what is usual for their product.

    A price can be too high or too low by ``price_factor``, a quantity only too high by ``quantity_factor``;
    signs don't matter, and a price of zero is no mistake.
    """
    fact = star["fact_sales"].where("product_key IS NOT NULL")
    lines = lookup(fact, _usual_values(fact.where("is_cancelled = 0")), "product_key", rows=star.rows("dim_product"), how="inner")
    price = F.abs("unit_price")
    odd_price = (price != 0) & ((price > F.col("usual_price") * price_factor) | (price * price_factor < F.col("usual_price")))
    odd_quantity = F.abs("quantity") > F.col("usual_quantity") * quantity_factor
    reason = F.when(odd_price & odd_quantity, "both").when(odd_price, "price").when(odd_quantity, "quantity")
    found = lines.withColumn("reason", reason).where("reason IS NOT NULL")
    return (lookup(found, star["dim_product"].select("product_key", "stock_code"), "product_key", rows=star.rows("dim_product"))
            .select("sale_key", "invoice_no", "stock_code", "quantity", "usual_quantity", "unit_price", "usual_price", "gross_amount", "reason"))


def weekly_demand_forecast(star: StarTables) -> DataFrame:
    """Units of each product expected in the week after the last complete one, by exponential smoothing.

    A level follows the weekly units and forecasts the next week; each product takes the smoothing weight
    that would have served it best so far. Weeks run from Monday to Sunday, and those without sales count.
    """
    dates = star["dim_date"]
    # The Monday after the last complete week; null without dates, which leaves no rows.
    ahead = dates.agg(F.trunc(F.date_add(F.max("sale_date"), 1), "week").alias("monday")).first()["monday"]
    weeks = dates.select("date_key", F.trunc("sale_date", "week").alias("week")).where(F.col("week") < F.lit(ahead).cast("date"))
    sales = star["fact_sales"].where("is_cancelled = 0 AND quantity > 0 AND product_key IS NOT NULL")
    weekly = (lookup(sales, weeks, "date_key", rows=star.rows("dim_date"), how="inner")
              .groupBy("product_key", "week").agg(F.sum("quantity").cast("double").alias("units")))
    sold = weekly.groupBy("product_key").agg(F.sort_array(F.collect_list(F.struct("week", "units"))).alias("sold"))

    def with_empty_weeks(entry: Column, place: Column) -> Column:
        until = F.coalesce(F.get("sold", place + 1)["week"], F.lit(ahead).cast("date"))
        empty = (F.datediff(until, entry["week"]) / 7 - 1).cast("int")
        return F.concat(F.array(entry["units"]), F.array_repeat(F.lit(0.0), empty))

    series = sold.select("product_key", F.col("sold")[0]["week"].alias("first_week"), F.flatten(F.transform("sold", with_empty_weeks)).alias("units"))

    def fitted(weight: float) -> Column:
        def week_later(state: Column, units: Column) -> Column:
            missed = units - state["level"]
            return F.struct((state["level"] + weight * missed).alias("level"), (state["squares"] + missed * missed).alias("squares"))

        start = F.struct(F.col("units")[0].alias("level"), F.lit(0.0).alias("squares"))
        return F.aggregate(F.slice("units", 2, F.size("units")), start, week_later, lambda s: F.struct(F.lit(weight).alias("weight"), s["level"].alias("level"), s["squares"].alias("squares")))

    fits = series.withColumn("fits", F.array(*[fitted(w) for w in SMOOTHING_WEIGHTS]))
    # Sums that differ by rounding alone tie, and the smallest weight wins.
    least = F.array_min(F.transform("fits", lambda fit: fit["squares"]))
    best = fits.withColumn("least", least).withColumn("best", F.filter("fits", lambda fit: fit["squares"] <= F.col("least") * (1 + 1e-9))[0])
    count = F.size("units")
    forecast = best.select("product_key", "first_week", count.alias("weeks"), (F.aggregate("units", F.lit(0.0), lambda a, b: a + b) / count).alias("mean_units"),
                           "best.weight", F.when(count > 1, F.sqrt(F.col("best.squares") / F.greatest(count - 1, F.lit(1)))).alias("typical_error"),
                           F.lit(ahead).cast("date").alias("forecast_week"), F.col("best.level").alias("forecast_units"))
    return (lookup(forecast, star["dim_product"].select("product_key", "stock_code"), "product_key", rows=star.rows("dim_product"))
            .select("stock_code", "first_week", "weeks", "mean_units", "weight", "typical_error", "forecast_week", "forecast_units"))
