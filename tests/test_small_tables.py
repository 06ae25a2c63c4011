"""Queries over small tables written for the test, with answers worked out by hand."""

import datetime as dt

from ledgerflow.operators import cells as cell_ops
from ledgerflow.operators import stocks as stock_ops
from ledgerflow.plans import cells, loans, stocks
from ledgerflow.sources.ticks import tick_lines_to_ticks
from tests.conftest import lines_df

# Loan lines, tick lines and cells made up for the tests.
LOANS = ["ana 1200 12 1 1-31-2020", "anabel 1200 12 1 1-31-2020", "ana 600 0 1 3-15-2019", "ana x 12 1 1-31-2020"]
TICKS = [
    "STOCK_NAME,TS,OPEN,PRICE,CHANGE,VOLUME,AMOUNT",
    "QQ1,20180305093000,4.0,4.5,0.5,10,45",
    "QQ1,20180305100000,3.5,4.25,0.5,20,85",
    "QQ12,20180305100000,1.0,9.0,0.5,20,180",
    "STOCK_NAME again",
    "stock_name,ts",
    "QQ1,20180306093000,5.0,1e999,0.5,10,45",
    "QQ1,20180306093000,5.0,6.0,0.5,1,6,more,fields",
]


def test_one_borrowers_bills_in_a_date_range(spark, out):
    lines_df(spark, LOANS).write.parquet(f"{out}/loan_lines.parquet")
    found = loans.borrower_bills_due_between(spark, out, "ana", "2020-03-15", "2020-04-30")
    rows = sorted((r["loan_id"], r["period"], r["due_date"], r["principal"], r["payment"], r["interest"]) for r in found.collect())
    assert rows == [
        (0, 2, dt.date(2020, 3, 31), 100.0, 111.0, 11.0),
        (0, 3, dt.date(2020, 4, 30), 100.0, 110.0, 10.0),
        (2, 12, dt.date(2020, 3, 15), 50.0, 50.0, 0.0),
    ]


def test_bars_of_one_symbol_and_header_lines(spark, out):
    lines_df(spark, TICKS).write.parquet(f"{out}/tick_lines.parquet")
    bars = sorted(tuple(r) for r in stocks.stock_bars_for_symbol(spark, out, "QQ1").collect())
    assert bars == [("QQ1", "20180305", 3.5, 4.5, 0.0, 30.0, 130.0), ("QQ1", "20180306", 5.0, 6.0, 0.0, 1.0, 6.0)]
    assert sorted(r["line_id"] for r in stocks.tick_header_lines(spark, out).collect()) == [0, 4]
    rejects = {r["line_id"]: r["reason"] for r in stocks.tick_line_rejects(spark, out).collect()}
    assert rejects == {5: "too few fields", 6: "bad number"}


def test_latest_cells_of_exact_qualifiers(spark, out):
    new, old = dt.datetime(2018, 2, 1), dt.datetime(2018, 1, 1)
    rows = [
        ("1", "people", "age", "31", None, new), ("1", "people", "age", "30", None, old), ("1", "acct", "age", "7", None, old),
        ("1", "people", "Age", "99", None, new), ("1", "people", "ages", "98", None, new), ("2", "people", "height", "", None, old),
    ]
    schema = "row_key string, family string, qualifier string, value string, tags string, cell_ts timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{out}/cell_store.parquet")
    found = cells.cell_qualifier_filter(spark, out, ("age", "height"))
    assert sorted((r["row_key"], r["family"], r["qualifier"], r["value"]) for r in found.collect()) == [
        ("1", "acct", "age", "7"), ("1", "people", "age", "31"), ("2", "people", "height", ""),
    ]


def test_bills_of_one_month_come_from_the_archive(spark, out):
    lines_df(spark, LOANS).write.parquet(f"{out}/loan_lines.parquet")
    found = loans.bill_month_search_job(spark, out, "2020-02", output=f"{out}/run")
    assert sorted(tuple(r) for r in found.collect()) == [(dt.date(2020, 2, 15), 50.0, 50.0, 0.0)] + [(dt.date(2020, 2, 29), 100.0, 112.0, 12.0)] * 2
    assert loans.find_month_bills(spark, f"{out}/run/bills", "2031-02").count() == 0


def test_price_history_orders_ticks_by_time_and_line(spark):
    # Tick lines made up for the test: a late line, equal times, and a gap of days.
    lines = lines_df(spark, [
        "QQ1,20180305100000,1,7,0,1,7", "QQ1,20180305093000,1,5,0,1,5", "QQ1,20180305100000,1,6,0,1,6",
        "QQ1,20180305094500,1,9,0,1,9", "QQ1,20180309093000,1,4,0,2,8", "qq1,20180306093000,1,3,0,1,3",
    ])
    rows = sorted(tuple(r) for r in stock_ops.price_history(tick_lines_to_ticks(lines)[0]).collect())
    assert rows == [
        ("QQ1", "20180305", 5.0, 9.0, 5.0, 6.0, None, 4.0, 27.0),
        ("QQ1", "20180309", 4.0, 4.0, 4.0, 4.0, -2.0, 2.0, 8.0),
        ("qq1", "20180306", 3.0, 3.0, 3.0, 3.0, None, 1.0, 3.0),
    ]


def test_families_keep_their_latest_versions(spark):
    day = [dt.datetime(2018, 1, d) for d in range(1, 5)]
    stored = [("1", family, "q", str(i), None, day[i]) for family in ("one", "two", "none", "free") for i in range(4)]
    table = spark.createDataFrame(stored, cells.CELL_SCHEMA)
    declared = spark.createDataFrame([("t", "one", 1), ("t", "two", 2), ("t", "none", 0), ("other", "free", 1)], cell_ops.FAMILY_SCHEMA)
    kept = cell_ops.kept_versions(table, declared, "t")
    found = sorted((r["family"], r["value"]) for r in kept.collect())
    assert found == [("free", "0"), ("free", "1"), ("free", "2"), ("free", "3"), ("none", "3"), ("one", "3"), ("two", "2"), ("two", "3")]
    assert sorted(cell_ops.kept_versions(kept, declared, "t").collect()) == sorted(kept.collect())
    assert cell_ops.kept_versions(table, declared, "unknown").count() == 16


def test_a_snapshot_keeps_families_that_are_empty_or_look_like_numbers(spark, out):
    stored = spark.createDataFrame([("1", f, "q", "v", None, dt.datetime(2018, 1, 1)) for f in ("", "01")], cells.CELL_SCHEMA)
    changes = spark.createDataFrame([], "mut_id long, op string, row_key string, family string, qualifier string, value string, mut_ts timestamp")
    declared = spark.createDataFrame([], cell_ops.FAMILY_SCHEMA)
    cells.run_mutation_apply(spark, stored, changes, declared, f"{out}/snapshot", f"{out}/quarantine")
    assert sorted(r["family"] for r in cells.read_snapshot(spark, f"{out}/snapshot").collect()) == ["", "01"]
