"""Plans over customers and products in time, on small stars with worked-out results and hot groups."""

import datetime as dt
import random

import pytest
from small_star import line, star_of

from starforge import jobs
from starforge.plans import history, quality


def test_periods_of_a_customer_leave_no_gap(spark):
    at = [dt.datetime(2023, 1, day) for day in range(1, 10)]
    lines = [(7, at[0], None, 1), (7, at[1], "France", 2), (7, at[2], None, 3), (7, at[3], "france", 5), (7, at[3], "Spain", 4),
             (7, at[4], "france", 6), (7, at[5], "France", 7), (8, at[2], None, 8), (0, at[1], "Spain", 9), (0, at[0], None, 10)]
    derived = spark.createDataFrame([(c, t, country, "f", n) for c, t, country, n in lines],
                                    "customer_id long, invoice_ts timestamp, country string, src_file string, src_line long")
    regions = spark.createDataFrame([("France", "West")], "country string, region string")
    found = [(r.history_key, r.customer_id, r.country, r.region == "West", r.valid_from, r.valid_to, r.is_current)
             for r in history.dim_customer_history(derived, regions).df.orderBy("history_key").collect()]
    assert found == [(1, 0, None, False, at[0], None, True), (2, 7, "France", True, at[0], at[3], False),
                     (3, 7, "france", False, at[3], at[5], False), (4, 7, "France", True, at[5], None, True), (5, 8, None, False, at[2], None, True)]


def test_results_of_checks_are_kept_cell_by_cell(spark):
    star = star_of(spark, [line(1, 1, 1, 1, 2, amount="0")])

    def broken(star):
        raise ValueError("made to fail")

    checks = (("broken", broken), ("amounts", lambda s: s["fact_sales"].selectExpr("sale_key", "gross_amount", "cast(null AS string) AS note")))
    outcomes, results = quality.run_suite(spark, star, checks)
    assert [tuple(r)[:3] for r in outcomes.collect()] == [("broken", "error", None), ("amounts", "ok", 1)]
    assert [tuple(r) for r in results.collect()] == [(2, "amounts", 1, 1, "sale_key", "1"), (2, "amounts", 1, 2, "gross_amount", "0.0000000"),
                                                     (2, "amounts", 1, 3, "note", None)]


def test_history_keeps_earlier_runs(spark, data_dir, scratch):
    source, target = f"{data_dir}/odd", scratch + "/wh"
    rows = jobs.validation_history(spark, source, target).toPandas()
    runs = sorted(set(rows.run_date))
    assert len(runs) > 1 and len(rows) == 21 * len(runs) and not rows.duplicated(["run_date", "stage", "metric"]).any()
    last = rows[rows.run_date == runs[-1]]
    metrics = {(r.stage, r.metric): r.value for r in jobs.run_metrics(spark, source).collect()}
    assert {(r.stage, r.metric): r.value for r in last.itertuples() if r.stage != "validation"} == metrics
    jobs.refresh_as_of(spark, jobs.landing(spark, source), jobs.regions(spark, source), runs[0], target)
    after = spark.read.schema(jobs.HISTORY_SCHEMA).parquet(f"{target}/_validation_history").toPandas()
    order = ["run_date", "stage", "metric"]
    assert after[rows.columns].sort_values(order).astype(str).values.tolist() == rows.sort_values(order).astype(str).values.tolist()
