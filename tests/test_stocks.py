from pyspark.sql import functions as F

from ledgerflow.operators import stocks as ops
from ledgerflow.plans import stocks as plans
from ledgerflow.sources.ticks import tick_lines_to_ticks, parse_ticks
from tests.conftest import lines_df

# Tick lines made up for the tests; ODD holds deliberately malformed ones.
TICKS = [
    "STOCK_NAME,TS,OPEN,PRICE,CHANGE,VOLUME,AMOUNT",
    "AAA,20180206093000,10.0,10.5,0.5,100,1050",
    "AAA,20180206150000,9.5,10.25,-0.25,200,2050",
    "STOCK_NAME,a second header",
    "AAA,20180207093000,11.0,11.5,0.5,10,115",
    "BBB,20180206093000,20.0,19.0,-1.0,5,95",
]

ODD = [
    "",
    "AAA,20180206093000,10.0,10.5,0.5,100",
    "AAA,2018020,10.0,10.5,0.5,100,1050",
    "AAA,20180206093000,NaN,10.5,0.5,100,1050",
    "AAA,20180206093000,10.0,10.5,0.5,n/a,1050",
    "stock_name,ts,open,price,change,volume,amount",
    "AAA,20180206093000, 1.0e1 ,10.5,0.5, 100 ,1050,extra",
    "aaa,20180206093000123,1,2,0,1,1",
    "AAA ,20180206093000,1,2,0,1,1",
]


def test_daily_bars_expected(spark):
    ticks, rejects = tick_lines_to_ticks(lines_df(spark, TICKS))
    assert rejects.count() == 0
    bars = {(r["symbol"], r["day"]): tuple(r)[2:] for r in ops.daily_bars(ticks).collect()}
    assert bars == {
        ("AAA", "20180206"): (9.5, 10.5, 0.0, 300.0, 3100.0),
        ("AAA", "20180207"): (11.0, 11.5, 0.0, 10.0, 115.0),
        ("BBB", "20180206"): (20.0, 19.0, 0.0, 5.0, 95.0),
    }


def test_odd_lines(spark):
    ticks, rejects = tick_lines_to_ticks(lines_df(spark, ODD))
    assert sorted(r["line_id"] for r in rejects.collect()) == [0, 1, 2, 3, 4, 5]
    symbols = sorted(r["symbol"] for r in ticks.collect())
    assert symbols == ["AAA", "AAA ", "aaa"]
    row = ticks.where(F.col("symbol") == "AAA").first()
    assert row["open_price"] == 10.0 and row["volume"] == 100.0 and row["day"] == "20180206"


def test_late_ticks(spark):
    lines = lines_df(spark, TICKS, src_file="ticks/feed0/20180207-p00.csv")
    parsed = parse_ticks(lines).where(F.col("valid"))
    late = ops.late_ticks(parsed).collect()
    assert sorted(r["line_id"] for r in late) == [1, 2, 5]
    assert {r["file_day"] for r in late} == {"20180207"}


def test_bar_store_merges_files_once(spark, out):
    day1 = lines_df(spark, TICKS[:3], src_file="t/20180206-a.csv")
    day2 = spark.createDataFrame(
        [(10, "t/20180207-a.csv", "AAA,20180206100000,9.0,12.0,0,1,2"),
         (11, "t/20180207-a.csv", "AAA,20180207093000,11.0,11.5,0.5,10,115")],
        "line_id bigint, src_file string, value string")
    store = plans.BarStore(spark, out)
    assert store.merge(day1) == 1
    assert store.merge(day2) == 2
    assert store.merge(day1) is None
    bars = {(r["symbol"], r["day"]): tuple(r)[2:] for r in store.current().collect()}
    everything = day1.unionByName(day2)
    direct = {(r["symbol"], r["day"]): tuple(r)[2:]
              for r in ops.daily_bars(tick_lines_to_ticks(everything)[0]).collect()}
    assert bars == direct
    assert bars[("AAA", "20180206")] == (9.0, 12.0, 0.0, 301.0, 3102.0)


def test_bar_job_and_day_search(spark, out):
    lines = lines_df(spark, TICKS + ["x"])
    plans.run_stock_bar_job(lines, f"{out}/bars", f"{out}/rej")
    plans.run_stock_bar_job(lines, f"{out}/bars", f"{out}/rej")
    assert plans.read_written_bars(spark, f"{out}/bars").count() == 3
    raw = spark.read.text(plans.current_bars_folder(spark, f"{out}/bars")).first()["value"]
    assert '"stockName"' in raw and '"volumn"' in raw and '"timestamp"' in raw
    found = plans.run_stock_day_search(spark, f"{out}/bars", "20180206", f"{out}/found")
    assert found.count() == 2
    assert sorted(r["value"] for r in spark.read.text(f"{out}/found").collect()) == [
        "[AAA,20180206,9.5,10.5,0.0,300.0,3100.0]", "[BBB,20180206,20.0,19.0,0.0,5.0,95.0]"]
    assert plans.run_stock_day_search(spark, f"{out}/bars", "abc", f"{out}/none").count() == 0


def test_bar_store_gives_the_same_bars_in_any_order(spark, out):
    def file(name, *values):
        return lines_df(spark, values, src_file=name)
    # The last file names no day, and its late tick belongs to the first day.
    files = [file("t/20180206-a.csv", *TICKS[:3]), file("t/20180207-a.csv", *TICKS[3:]), file(None, "AAA,20180206120000,9.0,12.0,0,1,2")]
    found = []
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0]):
        store = plans.BarStore(spark, f"{out}/{order[0]}")
        assert [store.merge(files[i]) for i in order] == [1, 2, 3]
        assert store.merge(files[2]) is None and store.merged_files().count() == 3
        found.append(sorted(tuple(r) for r in store.current().collect()))
    assert found[0] == found[1] == found[2]
    assert found[0][0] == ("AAA", "20180206", 9.0, 12.0, 0.0, 301.0, 3102.0) and len(found[0]) == 3


def test_merges_read_new_files_only(spark, out):
    first = lines_df(spark, TICKS[:3], src_file="t/20180206-a.csv")
    later = spark.createDataFrame([(20, "t/20180207-a.csv", "BBB,20180207093000,1.0,2.0,0,1,1")],
                                  "line_id bigint, src_file string, value string")
    store = plans.BarStore(spark, out)
    store.merge(first)
    store.merge(later)
    tags = [r["tag"] for r in store.commits().orderBy("version").collect()]
    parts = [spark.read.parquet(f"{out}/bars/tag={tag}").select("symbol", "day").collect() for tag in tags]
    assert [[tuple(r) for r in part] for part in parts] == [[("AAA", "20180206")], [("BBB", "20180207")]]
    before = sorted(tuple(r) for r in store.current().collect())
    assert store.compact() == 3
    assert sorted(tuple(r) for r in store.current().collect()) == before
    assert sorted(tuple(r) for r in store.current(1).collect()) == [("AAA", "20180206", 9.5, 10.5, 0.0, 300.0, 3100.0)]
