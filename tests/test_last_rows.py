"""The last row of each key, found by numbers that follow source order."""

from starforge.operators.dedup import last_rows
from starforge.plans.dimensions import last_product_lines


def test_last_rows_are_found_by_number(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", None), (3, "a", None), (4, None, "y")], "n long, k string, v string")
    assert sorted((r.n, r.k, r.v) for r in last_rows(df, ["k"], "n").collect()) == [(2, "b", None), (3, "a", None), (4, None, "y")]


def test_places_follow_source_order_and_lines_are_not_sorted(spark):
    rows = [("f2", 1, "a", "text"), ("f10", 7, "a", None), ("f2", 2, "a", None), ("f10", 9, "b", "only"), ("f2", 5, None, "none")]
    staged = spark.createDataFrame(rows, "src_file string, src_line long, stock_code string, description string")
    last = last_product_lines(staged)
    assert {r.stock_code: (r.src_file, r.src_line, r.line_count, r.had_text) for r in last.collect()} == {
        "a": ("f2", 2, 3, True), "b": ("f10", 9, 1, False)}
    assert "SortAggregate" not in last._jdf.queryExecution().executedPlan().toString()
