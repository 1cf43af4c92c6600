"""Dense keys: 1..N in order, unaffected by partition count or heavy ties."""

from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.operators import keys
from starforge.operators.dedup import keep_last
from starforge.operators.keys import rank_small, sequence_rows, total_before


def test_sequence_follows_order_over_many_partitions(spark):
    df = spark.range(0, 5000).selectExpr("id", "cast((id * 7919) % 5000 as bigint) as k")
    numbered = sequence_rows(df, ["k"], "key", partitions=13)
    rows = numbered.df.orderBy("key").collect()
    assert numbered.rows == 5000
    assert [r.key for r in rows] == list(range(1, 5001))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_heavy_ties_are_split_and_numbered_densely(spark):
    # A third of the rows share one order value; the tie-break column spreads them out.
    df = spark.range(0, 3000).selectExpr("case when id % 3 = 0 then 0 else id end as k", "id as tie")
    numbered = sequence_rows(df, ["k", "tie"], "key", partitions=8)
    keys = sorted(r.key for r in numbered.df.collect())
    assert keys == list(range(1, 3001))


def test_empty_input(spark):
    numbered = sequence_rows(spark.range(0).selectExpr("id as k"), ["k"], "key")
    assert numbered.rows == 0 and numbered.df.count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="aAbB10 ", max_size=4), min_size=1, max_size=40))
def test_sequence_matches_sorted_order(spark, codes):
    df = spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "code string, i long")
    rows = sequence_rows(df, ["code", "i"], "key", partitions=3).df.orderBy("key").collect()
    assert [(r.code, r.i) for r in rows] == sorted((c, i) for i, c in enumerate(codes))


def test_totals_before_run_over_partitions(spark):
    sizes = [(i * 37) % 11 for i in range(500)]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "i long, n long").repartition(5)
    got = {r.i: r.before for r in total_before(df, ["i"], "n", "before").collect()}
    assert got == {i: sum(sizes[:i]) for i in range(500)}
    assert total_before(df.where("i < 0"), ["i"], "n", "before").count() == 0


def test_rank_small(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "h int")
    assert [r.k for r in rank_small(df, ["h"], "k").orderBy("h").collect()] == [1, 2, 3]


def test_keep_last_keeps_the_whole_last_row_nulls_included(spark):
    df = spark.createDataFrame(
        [("a", "f1", 1, "x"), ("a", "f1", 2, None), ("a", "f0", 9, "y"), ("b", "f1", 1, "z")],
        "k string, src_file string, src_line long, v string")
    out = {r.k: r.v for r in keep_last(df, ["k"], ["src_file", "src_line"], ["v"]).collect()}
    assert out == {"a": None, "b": "z"}


def test_fact_keys_follow_source_order_across_files_and_partitions(spark):
    # Made-up landing lines in scrambled order over many files, with repeated lines.
    import random

    from starforge.plans.star import build_star

    rng = random.Random(7)
    rows = []
    for f in range(12):
        for line in range(1, 41):
            copies = 2 if line % 9 == 0 else 1
            for _ in range(copies):
                rows.append((f"landing/2023-01-{f + 1:02d}/b.csv", line, None, f"{f}-{line}", f"P{line % 5}", "d",
                             "1", f"1/{f + 1}/2023 {line % 24}:{line % 60:02d}", "1.00", str(12000 + line % 7), "France"))
    rng.shuffle(rows)
    landing = spark.createDataFrame(rows, "src_file string, src_line bigint, landed_at timestamp_ntz, InvoiceNo string, "
                                          "StockCode string, Description string, Quantity string, InvoiceDate string, "
                                          "UnitPrice string, CustomerID string, Country string").repartition(5)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        fact = build_star(landing).fact_sales.df.orderBy("sale_key").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    expected = sorted((r[0], r[1], r[3]) for r in rows)
    assert [r.sale_key for r in fact] == list(range(1, len(rows) + 1))
    assert [r.invoice_no for r in fact] == [e[2] for e in expected]


def test_range_partitions_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    spark.range(1000).write.parquet(str(tmp_path / "rows"))
    monkeypatch.setattr(keys, "ROWS_PER_RANGE", 10)
    assert keys.range_partitions(spark.read.parquet(str(tmp_path / "rows"))) == 100
