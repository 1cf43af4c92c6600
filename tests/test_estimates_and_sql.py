"""Queries without reference SQL: the approximate count against an exact one, and caller SQL."""

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.session import default_warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_active_customers_within_five_percent(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    estimate = {(r.year, r.month): (r.lines, r.active_customers)
                for r in jobs.approx_monthly_active_customers(spark, source).collect()}
    lines = jobs.enrich_lines(spark, source)
    exact = {(r.year, r.month): (r.lines, r.active)
             for r in lines.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct(F.when(F.col("customer_id") != 0, F.col("customer_id"))).alias("active")).collect()}
    assert estimate.keys() == exact.keys()
    for month, (n, active) in exact.items():
        assert estimate[month][0] == n
        if active == 0:
            assert estimate[month][1] == 0
        else:
            assert abs(estimate[month][1] - active) <= 0.05 * active


def test_query_warehouse_answers_caller_sql(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    star = jobs.published_star(spark, source)
    got = jobs.query_warehouse(spark, source, "SELECT count(*) AS n, sum(is_cancelled) AS c FROM FACT_VENTAS").collect()
    fact = star["fact_sales"]
    assert got[0].n == fact.count() and got[0].c == fact.agg(F.sum("is_cancelled")).collect()[0][0]
    joined = jobs.query_warehouse(spark, source).count()
    assert joined == fact.count()
    assert default_warehouse(spark, source) == default_warehouse(spark, source + "/")
