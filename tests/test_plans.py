"""Plan checks: no Python in the star build, pruned scans, bounded broadcasts, skew-safe joins."""

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import quality, reports
from starforge.plans.enrich import enrich_lines
from starforge.plans.star import build_star
from starforge.plans.tables import StarTables
from starforge.session import BROADCAST_ROWS_CONF
from starforge.sources.landing_table import read_invoice_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_scan_is_pruned_and_has_no_python(spark, data_dir):
    landing = jobs.landing(spark, f"{data_dir}/sf0.001")
    plan = _plan(enrich_lines(landing, jobs.regions(spark, f"{data_dir}/sf0.001")).select("sale_date"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "InvoiceDate" in plan and "Description" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BroadcastHashJoin" in plan


def test_reports_broadcast_small_dimensions(spark, data_dir):
    star = jobs.published_star(spark, f"{data_dir}/sf0.001")
    plan = _plan(reports.sales_by_region(star))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_dimensions_take_the_shuffle_path_with_the_same_result(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    star = jobs.published_star(spark, source)
    expected = reports.top_products_per_region(star).collect()
    orphans = sorted(tuple(r) for r in quality.orphan_foreign_keys(star).collect())
    limits = {BROADCAST_ROWS_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        plain = StarTables(star.tables, {})
        plan = _plan(reports.top_products_per_region(plain))
        assert "SortMergeJoin" in plan
        assert reports.top_products_per_region(plain).collect() == expected
        assert sorted(tuple(r) for r in quality.orphan_foreign_keys(plain).collect()) == orphans
        rebuilt = build_star(jobs.landing(spark, source), jobs.regions(spark, source))
        fact = rebuilt.fact_sales.df
        assert sorted(tuple(r) for r in fact.collect()) == sorted(tuple(r) for r in star["fact_sales"].collect())
    finally:
        for key in limits:
            spark.conf.unset(key)


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_star_does_not_depend_on_partition_count(spark, data_dir, partitions):
    source = f"{data_dir}/sf0.001"
    reference = jobs.published_star(spark, source)["fact_sales"]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        fact = build_star(jobs.landing(spark, source), jobs.regions(spark, source)).fact_sales.df
        assert sorted(tuple(r) for r in fact.collect()) == sorted(tuple(r) for r in reference.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_checks_read_what_they_check(spark, data_dir):
    star = jobs.published_star(spark, f"{data_dir}/sf0.001")
    broken = star["fact_sales"].withColumn("gross_amount", F.raise_error(F.lit("unreadable")).cast("decimal(27,7)"))
    outcomes = {r.check_name: r.status for r in quality.run_checks(spark, StarTables({**star.tables, "fact_sales": broken}, {})).collect()}
    assert list(outcomes) == [name for name, _ in quality.VALIDATION_CHECKS]
    assert {name for name, status in outcomes.items() if status == "ok"} == {"table_counts", "null_foreign_keys"}


def test_products_rank_by_the_revenue_shown(spark):
    # Made-up lines: 10.001 and 10.004 both show as 10.00, so the stock code decides.
    fact = spark.sql("SELECT 1 AS customer_key, key AS product_key, 0 AS is_cancelled, CAST(amount AS decimal(27,7)) AS gross_amount "
                     "FROM VALUES (1, 10.001), (2, 10.004) AS lines(key, amount)")
    products = spark.sql("SELECT * FROM VALUES (1, 'A'), (2, 'B') AS p(product_key, stock_code)")
    customers = spark.sql("SELECT 1 AS customer_key, 'north' AS region")
    star = StarTables({"fact_sales": fact, "dim_product": products, "dim_customer": customers}, {})
    assert [r.stock_code for r in reports.top_products_per_region(star).collect()] == ["A", "B"]


def test_a_landing_table_without_a_column_is_refused(spark, data_dir, scratch):
    spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines.parquet").drop("Quantity").write.parquet(f"{scratch}/lines")
    with pytest.raises(ValueError, match="Quantity"):
        read_invoice_lines(spark, f"{scratch}/lines")
