"""The validation history: a star for each quarter from lines that are parsed once."""

from __future__ import annotations

import datetime as dt

from starforge import jobs
from starforge.plans import quality, star
from starforge.plans.staging import LANDING_SCHEMA
from starforge.plans.tables import StarTables
from starforge.sources import warehouse


def tables_of(frames):
    return {name: sorted(map(tuple, table.collect()), key=repr) for name, table in frames.items()}


def test_each_quarter_gets_its_full_star_from_lines_parsed_once(spark, scratch, monkeypatch):
    # Landing rows made up for the test: files come in any order, one in two quarters and one with a copy of an earlier row.
    quarters = [dt.datetime(2022, 11, 3), dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 31, 23, 59), dt.datetime(2023, 4, 1)]
    date = "2022-10-0{} 10:0{}:00"
    rows = [("m", 1, 0, "A", date.format(3, 1), "7"), ("m", 2, 0, "B", date.format(4, 2), ""), ("m", 4, 0, "B", "no date", "7"),
            ("c", 1, 1, "A", date.format(1, 1), "8"), ("z", 1, 2, "C", date.format(9, 5), "7"), ("m", 3, 2, "0", date.format(2, 7), "9"),
            ("m", 2, 3, "B", date.format(4, 2), ""), ("a", 1, 3, None, date.format(5, 1), "8")]
    landing = spark.createDataFrame([(file, number, quarters[q], f"{'C' if number == 3 else ''}{file}", code, f"{code} {file}", "2", at, "1.5", customer,
                                      "France" if q else "Spain") for file, number, q, code, at, customer in rows], LANDING_SCHEMA)
    landing.write.parquet(f"{scratch}/invoice_lines.parquet")
    regions = spark.createDataFrame([("France", "West")], "country string, region string")
    regions.write.parquet(f"{scratch}/country_regions.parquet")

    parsed, published = [], {}
    parse, publish = star.derive_all_lines, warehouse.publish_tables

    def noted(tables, folder, source=""):
        manifest = publish(tables, folder, source)
        published[source.split()[-1]] = tables_of(warehouse.open_warehouse(spark, folder))
        return manifest

    with monkeypatch.context() as patched:
        patched.setattr(star, "derive_all_lines", lambda *a, **k: parsed.append(1) or parse(*a, **k))
        patched.setattr(warehouse, "publish_tables", noted)
        history = jobs.validation_history(spark, scratch, f"{scratch}/wh").collect()
    assert len(parsed) == 1 and list(published) == ["2023-01-01", "2023-04-01", "2023-07-01"]
    for run_date, stored in published.items():
        landed = landing.where(f"landed_at < timestamp_ntz'{run_date}'")
        full = star.build_star(landed, regions)
        assert stored == tables_of(full.tables())
        metrics = quality.run_metrics(landed, StarTables(full.tables(), full.counts()))
        assert {(r.stage, r.metric): r.value for r in history if str(r.run_date) == run_date and r.stage != "validation"} == {
            (r.stage, r.metric): r.value for r in metrics.collect()}
    assert {str(r.max_invoice_ts) for r in history if r.run_date == dt.date(2023, 1, 1)} == {"2022-10-04 10:02:00"}
