"""Plans over products, and the star refreshed by upsert, on small inputs with worked-out results."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from small_star import line, star_of

from starforge.config import DEFAULT_CONFIG, STAR_TABLES
from starforge.plans import products
from starforge.plans.star import build_star
from starforge.plans.staging import LANDING_SCHEMA
from starforge.sources import warehouse
from starforge.streaming import upsert


def test_catalog_takes_the_wording_of_most_lines(spark):
    composed, apart = "CAFÉ TIN", "café  tin "
    texts = [("p0001", composed), ("p0001", apart), ("p0001", "damaged"), ("p0001", None),   # one wording in two forms
             ("p0002", "Mug"), ("p0002", "Cup"), ("p0002", "cup"), ("p0002", "MUG"),          # a tie: the last seen wins
             ("p0003", None), ("p0003", " \t"), (None, "loose")]
    staged = spark.createDataFrame([(code, text, "f", i) for i, (code, text) in enumerate(texts)],
                                   "stock_code string, description string, src_file string, src_line long")
    star = star_of(spark, [], products=3)
    star.tables["dim_product"] = star["dim_product"].withColumn("description", F.lit("last"))
    found = {r.stock_code: tuple(r)[1:] for r in products.product_catalog(staged, star).collect()}
    assert found == {"p0001": (composed, 2, 4, 2, "last"), "p0002": ("MUG", 2, 4, 2, "last"), "p0003": ("SIN DESCRIPCIÓN", 0, 2, 0, "last")}


def test_drivers_add_up_to_the_change(spark):
    """Days 1 to 31 are January, 32 to 59 February, 60 to 90 March, 91 to 120 April."""
    fact = [line(1, 1, 1, 1, 2, 10, amount="20"), line(2, 2, 1, 2, 2, 1, amount="7"),                     # January
            line(3, 32, 1, 1, 2, 4, amount="12"), line(4, 40, 1, None, 2, 1, amount="5"),                 # February
            line(5, 33, 1, 1, 2, 9, 1, amount="99"), line(6, 33, 1, 1, 2, -9, amount="-9"), line(7, 33, 1, 1, 2, 9),
            line(8, 95, 1, 1, 2, 1, amount="1.005")]                                                       # none in March
    found = [tuple(r)[1:] for r in products.revenue_change_drivers(star_of(spark, fact, days=120)).orderBy("month_start").collect()]
    assert found == [(D("17.00"), D("27.00"), -12.0, 4.0, 5.0, -7.0), (D("0.00"), D("17.00"), 0.0, 0.0, 0.0, -17.0),
                     (D("1.01"), D("0.00"), 0.0, 0.0, 1.005, 0.0)]
    assert products.revenue_change_drivers(star_of(spark, fact[:2])).count() == 0
    assert products.revenue_change_drivers(star_of(spark, [])).count() == 0


def test_unusual_lines_at_and_beyond_the_limits(spark):
    fact = [line(i, 1, 1, 1, 2, 2, price=3) for i in range(1, 4)] + [line(i, 1, 1, 1, 2, 9, price=8) for i in range(4, 7)]  # medians 3 and 2
    fact += [line(10, 1, 1, 1, 2, 200, price=30), line(11, 1, 1, 1, 2, 1, price="0.3"), line(12, 1, 1, 1, 2, -1, price=0),
             line(13, 1, 1, 1, 2, -201, 1, price=3), line(14, 1, 1, 1, 2, 1, 1, price="-30.01"), line(15, 1, 1, 1, 2, 900, 1, price="0.29"),
             line(16, 1, 1, 2, 2, 900, 1, price=900), line(17, 1, 1, None, 2, 900, price=900)]
    # Lines 10 to 12 count towards the medians as well; lines 20 to 22 balance them.
    fact += [line(i, 1, 1, 1, 2, 2, price=3) for i in (20, 21, 22)]
    rows = products.unusual_lines(star_of(spark, fact)).collect()
    assert {(r.usual_price, r.usual_quantity) for r in rows} == {(D(3), D(2))}
    assert {r.sale_key: r.reason for r in rows} == {13: "quantity", 14: "price", 15: "both"}


def test_forecast_follows_the_weekly_units(spark):
    """Day 1 is a Sunday, so day 2 begins the second week; the 60 days end in the middle of the tenth."""
    steady = [line(i, 2 + 7 * i, 1, 1, 2, 5) for i in range(9)]                  # the last one lies in the unfinished week
    late = [line(20, 51, 1, 2, 2, 4), line(21, 52, 1, 2, 2, 3)]                  # one complete week
    gap = [line(30, 1, 1, 3, 2, 8), line(31, 16, 1, 3, 2, 2), line(32, 17, 1, 3, 2, 2, 1)]
    new = [line(40, 58, 1, 4, 2, 4)]                                             # nothing complete yet
    rows = {r.stock_code: r for r in products.weekly_demand_forecast(star_of(spark, steady + late + gap + new)).collect()}
    assert set(rows) == {"p0001", "p0002", "p0003"} and {r.forecast_week for r in rows.values()} == {dt.date(2023, 2, 27)}
    assert tuple(rows["p0001"])[1:6] == (dt.date(2023, 1, 2), 8, 5.0, 0.1, 0.0) and rows["p0001"].forecast_units == 5
    assert tuple(rows["p0002"])[1:6] == (dt.date(2023, 2, 20), 1, 7.0, 0.1, None) and rows["p0002"].forecast_units == 7
    best = None
    for weight in products.SMOOTHING_WEIGHTS:
        level, squares = 8.0, 0.0
        for units in (0, 0, 2, 0, 0, 0, 0, 0):
            squares, level = squares + (units - level) ** 2, level + weight * (units - level)
        best = min(best or (squares, weight, level), (squares, weight, level))
    got = rows["p0003"]
    assert (got.first_week, got.weeks, got.weight) == (dt.date(2022, 12, 26), 9, best[1])
    assert (got.typical_error, got.forecast_units) == pytest.approx(((best[0] / 8) ** 0.5, best[2]))
    assert products.weekly_demand_forecast(star_of(spark, [], days=0)).count() == 0


def landed(spark, *rows):
    """Landing rows (file, line, day of arrival, quantity, date) made up for the test."""
    return spark.createDataFrame([(file, number, dt.datetime(2023, 2, day), f"i{number}", f"code{number % 3}", "Mug", quantity, date, "2.50", "7", "France")
                                  for file, number, day, quantity, date in rows], LANDING_SCHEMA)


def stored(spark, folder):
    return {name: sorted(map(tuple, table.collect()), key=repr) for name, table in warehouse.open_warehouse(spark, folder).items()}


def test_rows_that_come_again_replace_their_earlier_copy(spark, scratch):
    date, target = "2023-01-05 10:00:00", scratch + "/wh"
    first = landed(spark, ("a", 1, 1, "1", date), ("a", 2, 1, "2", date), ("b", 1, 1, "3", date), ("a", 1, 1, "1", date))
    again = landed(spark, ("a", 1, 2, "1", date), ("a", 2, 2, "20", date), ("b", 1, 2, "3", "no date"), ("0", 1, 2, "4", date), ("c", 3, 2, "2", date))
    upsert.upsert_star(spark, first, None, target)
    upsert.upsert_star(spark, again, None, target)
    once = landed(spark, ("a", 1, 2, "1", date), ("a", 2, 2, "20", date), ("0", 1, 2, "4", date), ("c", 3, 2, "2", date))
    warehouse.publish_tables(build_star(once).tables(), scratch + "/full")
    expected = stored(spark, scratch + "/full")
    assert stored(spark, target) == expected and len(expected["fact_sales"]) == 4

    source = warehouse.manifest_source(spark, target)
    upsert.upsert_star(spark, first, None, target)  # an old delivery once more: nothing is stored or published
    upsert.upsert_star(spark, again.limit(0), None, target)
    assert warehouse.manifest_source(spark, target) == source and stored(spark, target) == expected


def test_a_stopped_upsert_can_be_started_again(spark, scratch, monkeypatch):
    date, target = "2023-01-05 10:00:00", scratch + "/wh"
    upsert.upsert_star(spark, landed(spark, ("a", 1, 1, "1", date)), None, target)
    before = stored(spark, target)
    more = landed(spark, ("a", 2, 2, "5", date))

    def stop(*_):
        raise RuntimeError("made to stop")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "publish_tables", stop)
        with pytest.raises(RuntimeError, match="made to stop"):
            upsert.upsert_star(spark, more, None, target)
    assert stored(spark, target) == before and len(upsert.stored_runs(spark, target)) == 1
    upsert.upsert_star(spark, more, None, target)
    assert len(stored(spark, target)["fact_sales"]) == 2 and len(upsert.stored_runs(spark, target)) == 2
    # A changed mapping reaches customers stored by earlier runs.
    regions = spark.createDataFrame([("France", "Mainland")], "country string, region string")
    upsert.upsert_star(spark, more, regions, target)
    assert stored(spark, target)["dim_customer"][0][-1] == "Mainland"
    assert set(stored(spark, target)) == set(STAR_TABLES)


def test_only_rows_from_the_common_time_are_compared(spark, scratch):
    date = "2023-01-05 10:00:00"
    rows = [("a", n, day, str(n), date) for day in (1, 2, 3) for n in range(day * 10, day * 10 + 4)]
    earlier, later = landed(spark, *rows[:8]), landed(spark, *rows[4:])
    upsert.parsed_rows(earlier, DEFAULT_CONFIG).write.parquet(scratch + "/stored")
    stored_rows = spark.read.parquet(scratch + "/stored").select(*upsert.VERSION)
    found = upsert.new_rows(later, stored_rows, DEFAULT_CONFIG)
    assert sorted(r.src_line for r in found.collect()) == [30, 31, 32, 33]
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LeftAnti" in line]
    assert len(joins) == 1
    # Both sides of the comparison read the second day only.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("<= 2023-02-02 00:00:00") >= 2
    assert upsert.new_rows(landed(spark, *rows[8:]), stored_rows, DEFAULT_CONFIG).count() == 4
