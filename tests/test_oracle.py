"""Every star job against its reference SQL, run by DuckDB over the same landing tables."""

import pytest
from compare import diff, duckdb_rows, in_order

from starforge import jobs
from starforge.plans import behaviour_sql, products_sql, star_sql

CASES = {
    "stage_lines": star_sql.STAGE_LINES_SQL,
    "enrich_lines": star_sql.ENRICH_LINES_SQL,
    "undated_lines": star_sql.UNDATED_LINES_SQL,
    "staged_date_range": star_sql.STAGED_DATE_RANGE_SQL,
    "parse_invoice_dates": star_sql.PARSE_INVOICE_DATES_SQL,
    "parse_quantities": star_sql.PARSE_QUANTITIES_SQL,
    "parse_unit_prices": star_sql.PARSE_UNIT_PRICES_SQL,
    "parse_customer_ids": star_sql.PARSE_CUSTOMER_IDS_SQL,
    "landing_null_profile": star_sql.LANDING_NULL_PROFILE_SQL,
    "landing_file_summary": star_sql.LANDING_FILE_SUMMARY_SQL,
    "country_region_lookup": star_sql.COUNTRY_REGION_LOOKUP_SQL,
    "late_arrivals": star_sql.LATE_ARRIVALS_SQL,
    "landing_repeats": star_sql.LANDING_REPEATS_SQL,
    "invoice_totals": star_sql.INVOICE_TOTALS_SQL,
    "customers_with_several_countries": star_sql.CUSTOMERS_WITH_SEVERAL_COUNTRIES_SQL,
    "products_without_description": star_sql.PRODUCTS_WITHOUT_DESCRIPTION_SQL,
    "dim_date": star_sql.DIM_DATE_SQL,
    "dim_time": star_sql.DIM_TIME_SQL,
    "dim_product": star_sql.DIM_PRODUCT_SQL,
    "dim_customer": star_sql.DIM_CUSTOMER_SQL,
    "fact_sales": star_sql.FACT_SALES_SQL,
    "publish_star": star_sql.MANIFEST_SQL,
    "table_counts": star_sql.TABLE_COUNTS_SQL,
    "null_foreign_keys": star_sql.NULL_FOREIGN_KEYS_SQL,
    "measure_consistency": star_sql.MEASURE_CONSISTENCY_SQL,
    "measure_consistency_all": star_sql.MEASURE_CONSISTENCY_ALL_SQL,
    "orphan_foreign_keys": star_sql.ORPHAN_FOREIGN_KEYS_SQL,
    "dimension_key_check": star_sql.DIMENSION_KEY_CHECK_SQL,
    "fact_matches_staged": star_sql.FACT_MATCHES_STAGED_SQL,
    "report_totals_agree": star_sql.REPORT_TOTALS_AGREE_SQL,
    "null_amount_lines": star_sql.NULL_AMOUNT_LINES_SQL,
    "nonpositive_price_lines": star_sql.NONPOSITIVE_PRICE_LINES_SQL,
    "validation_suite": star_sql.VALIDATION_SUITE_SQL,
    "run_metrics": star_sql.RUN_METRICS_SQL,
    "cancellation_summary": star_sql.CANCELLATION_SUMMARY_SQL,
    "sales_by_region": star_sql.SALES_BY_REGION_SQL,
    "sales_by_day_part": star_sql.SALES_BY_DAY_PART_SQL,
    "top_products": star_sql.TOP_PRODUCTS_SQL,
    "monthly_sales": star_sql.MONTHLY_SALES_SQL,
    "daily_sales": star_sql.DAILY_SALES_SQL,
    "sales_by_weekday": star_sql.SALES_BY_WEEKDAY_SQL,
    "sales_by_hour": star_sql.SALES_BY_HOUR_SQL,
    "region_monthly_revenue": star_sql.REGION_MONTHLY_REVENUE_SQL,
    "iso_week_sales": star_sql.ISO_WEEK_SALES_SQL,
    "sales_by_weekday_day_part": star_sql.SALES_BY_WEEKDAY_DAY_PART_SQL,
    "customer_summary": star_sql.CUSTOMER_SUMMARY_SQL,
    "top_customers": star_sql.TOP_CUSTOMERS_SQL,
    "product_cancellations": star_sql.PRODUCT_CANCELLATIONS_SQL,
    "customer_type_summary": star_sql.CUSTOMER_TYPE_SUMMARY_SQL,
    "top_products_by_quantity": star_sql.TOP_PRODUCTS_BY_QUANTITY_SQL,
    "sales_by_country": star_sql.SALES_BY_COUNTRY_SQL,
    "top_products_per_region": star_sql.TOP_PRODUCTS_PER_REGION_SQL,
    "match_cancellations": behaviour_sql.MATCH_CANCELLATIONS_SQL,
    "products_bought_together": behaviour_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "cohort_retention": behaviour_sql.COHORT_RETENTION_SQL,
    "dim_customer_history": behaviour_sql.DIM_CUSTOMER_HISTORY_SQL,
    "customer_country_history": behaviour_sql.CUSTOMER_COUNTRY_HISTORY_SQL,
    "product_catalog": products_sql.PRODUCT_CATALOG_SQL,
    "revenue_change_drivers": products_sql.REVENUE_CHANGE_DRIVERS_SQL,
    "unusual_lines": products_sql.UNUSUAL_LINES_SQL,
    "weekly_demand_forecast": products_sql.WEEKLY_DEMAND_FORECAST_SQL,
    "upsert_sales_star": products_sql.UPSERT_SALES_STAR_SQL,
}

ORDERED = {"cancellation_summary", "sales_by_region", "sales_by_day_part", "top_products", "top_customers",
           "top_products_by_quantity", "measure_consistency", "validation_suite"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    source = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, source)
    cols, expected = duckdb_rows(source, CASES[name])
    rows = df.collect()
    assert df.columns == cols
    assert diff(rows, expected) == ""
    if name in ORDERED:
        assert in_order(rows) == in_order(expected)


def test_full_refresh_stores_counters_and_quarantine(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    jobs.build_sales_star(spark, source, warehouse_dir=scratch + "/wh")
    stored = spark.read.parquet(scratch + "/wh/_run_metrics").collect()
    assert diff(stored, duckdb_rows(source, star_sql.RUN_METRICS_SQL)[1]) == ""
    quarantine = spark.read.parquet(scratch + "/wh/_undated").collect()
    assert diff(quarantine, duckdb_rows(source, star_sql.UNDATED_LINES_SQL)[1]) == ""
    suite = spark.read.parquet(scratch + "/wh/_validation").collect()
    assert diff(suite, duckdb_rows(source, star_sql.VALIDATION_SUITE_SQL)[1]) == ""
