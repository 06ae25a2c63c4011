import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import cells as ops
from ledgerflow.plans import cells as plans

T0 = dt.datetime(2018, 1, 1)
# Cells of a made-up people table.
PEOPLE = [
    ("1", "name", "甲"), ("1", "sex", "女"), ("1", "age", "30"), ("1", "height", "165"),
    ("2", "name", "乙"), ("2", "sex", "男"), ("2", "age", "41"), ("2", "height", "180"),
    ("10", "name", "丙"), ("10", "age", "25"),
    ("3", "name", "丁"),
]
SCHEMA = "row_key string, family string, qualifier string, value string, tags string, cell_ts timestamp"
MUT_SCHEMA = ("mut_id bigint, op string, row_key string, family string, qualifier string, value string, "
              "mut_ts timestamp")
FAMILIES = [("demo:people", "people", 3), ("demo:people", "acct", 1), ("demo:result", "people", 1)]


@pytest.fixture
def cells(spark):
    rows = [(k, "people", q, v, None, T0) for k, q, v in PEOPLE]
    # an older version that must never count
    rows.append(("1", "people", "age", "unknown", None, T0 - dt.timedelta(days=1)))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def families(spark):
    return spark.createDataFrame(FAMILIES, "table_name string, family string, max_versions int")


def keys_of(df):
    return sorted({r["row_key"] for r in df.collect()})


def test_scan_and_flatten(spark, cells):
    latest = ops.latest_cells(cells)
    assert latest.count() == 11
    assert latest.where((F.col("row_key") == "1") & (F.col("qualifier") == "age")).first()["value"] == "30"
    maps = ops.to_row_maps(latest)
    wide = ops.to_wide(maps, ["people:name", "people:sex", "people:age", "people:height"])
    back = ops.from_wide(wide)
    assert back.exceptAll(latest.select("row_key", "family", "qualifier", "value")).count() == 0
    assert back.count() == 11
    again = {r["row_key"]: r["cells"] for r in ops.to_row_maps(back).collect()}
    assert again == {r["row_key"]: r["cells"] for r in maps.collect()}
    with pytest.raises(ValueError):
        ops.scan(cells, ["people"])
    assert ops.scan(cells, ["people:height"]).count() == 2


def test_pages(spark, cells):
    latest = ops.latest_cells(cells)
    page = ops.page(latest, 1, 2)
    assert keys_of(page) == ["10", "2"] and page.count() == 6
    heights = ops.scan(cells, ["people:height"])
    assert keys_of(ops.page(heights, 1, 0)) == ["2"]
    assert keys_of(ops.page(latest, 0, 0)) == ["1", "10", "2", "3"]
    assert keys_of(ops.page(latest, -3, 1)) == ["1"]
    covered = []
    for off in range(0, 4, 3):
        covered += keys_of(ops.page(latest, off, 3))
    assert covered == ["1", "10", "2", "3"]


def test_get_rows(spark, cells):
    latest = ops.latest_cells(cells)
    assert ops.get_rows(latest, ["9"]).count() == 0
    assert ops.get_rows(latest, ["2", "2", "3"]).count() == 5


def test_totals(spark, cells, families, out):
    put = plans.run_cell_totals(spark, cells, families, f"{out}/result")
    assert {r["qualifier"]: r["value"] for r in put.collect()} == {"total_age": "96", "total_height": "345"}
    plans.run_cell_totals(spark, cells, families, f"{out}/result")
    from ledgerflow.sinks.versioned import VersionedTable
    table = VersionedTable(spark, f"{out}/result", plans.CELL_SCHEMA)
    assert table.latest_version() == 1


def test_totals_fail_on_bad_value(spark, cells, families, out):
    bad = cells.unionByName(spark.createDataFrame([("4", "people", "age", " 32.5", None, T0)], SCHEMA))
    with pytest.raises(plans.TotalsError):
        plans.run_cell_totals(spark, bad, families, f"{out}/result")
    padded = cells.unionByName(spark.createDataFrame([("4", "people", "age", " 007 ", None, T0)], SCHEMA))
    put = plans.run_cell_totals(spark, padded, families, f"{out}/result2")
    assert {r["qualifier"]: r["value"] for r in put.collect()}["total_age"] == "103"


def test_mutations(spark, cells, families):
    t = dt.datetime(2018, 7, 1)
    muts = spark.createDataFrame([
        (1, "put", "10", "people", "age", "26", t),
        (1, "put", "10", "people", "age", "26", t),
        (2, "put", "10", "people", "height", "170", t),
        (3, "delete_row", "2", None, None, None, t),
        (4, "delete_column", "3", "people", "name", None, t),
        (5, "PUT", "1", "people", "age", "1", t),
        (6, "put", "1", "legacy", "x", "1", t),
        (7, "put", "1", "people", "age", None, t),
        (8, "put", "2", "people", "age", "50", t + dt.timedelta(hours=1)),
        (9, "delete_column", "1", None, "age", None, t),
    ], MUT_SCHEMA)
    classified = ops.classify_mutations(muts, families, "demo:people")
    assert sorted(r["mut_id"] for r in ops.quarantined_mutations(classified).collect()) == [5, 6, 7, 9]
    valid = ops.valid_mutations(classified)
    latest = ops.latest_cells(cells)
    upserted = ops.upsert(latest, valid)
    assert upserted.count() == 12
    assert ops.upsert(upserted, valid).exceptAll(upserted).count() == 0
    assert ops.delete_rows(latest, valid).count() == 7
    once = ops.delete_rows(ops.delete_columns(latest, valid), valid)
    twice = ops.delete_rows(ops.delete_columns(once, valid), valid)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0
    assert keys_of(ops.delete_columns(latest, valid)) == ["1", "10", "2"]
    applied = {(r["row_key"], r["qualifier"]): r for r in ops.apply_mutations(latest, valid).collect()}
    assert ("2", "name") not in applied and applied[("2", "age")]["value"] == "50"
    assert applied[("10", "age")]["value"] == "26" and applied[("10", "age")]["tags"] is None
    assert ("3", "name") not in applied
    assert len(applied) == 11 - 4 + 1 - 1 + 1
    again = ops.apply_mutations(ops.apply_mutations(latest, valid), valid)
    assert again.exceptAll(ops.apply_mutations(latest, valid)).count() == 0


def test_put_after_row_delete_recreates(spark, cells, families):
    t = dt.datetime(2018, 7, 1)
    muts = spark.createDataFrame([
        (1, "delete_row", "1", None, None, None, t),
        (2, "put", "1", "people", "age", "31", t + dt.timedelta(minutes=1)),
        (3, "put", "1", "people", "sex", "男", t - dt.timedelta(minutes=1)),
        (4, "delete_row", "10", None, None, None, t),
        (5, "put", "10", "people", "age", "9", t),
    ], MUT_SCHEMA)
    valid = ops.valid_mutations(ops.classify_mutations(muts, families, "demo:people"))
    applied = {(r["row_key"], r["qualifier"]): r["value"] for r in ops.apply_mutations(ops.latest_cells(cells), valid).collect()}
    assert {k for k in applied if k[0] == "1"} == {("1", "age")}
    assert {k for k in applied if k[0] == "10"} == {("10", "age")}


def test_extend_families(spark, families, out):
    store = plans.FamilyStore(spark, f"{out}/fam")
    store.seed(families)
    first = store.extend("demo:people", ["people", "acct", "legacy"])
    second = store.extend("demo:people", ["people", "acct", "legacy"])
    assert first.count() == 4 and second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0
    created = store.extend("demo:archive", ["people"])
    assert created.where(F.col("table_name") == "demo:archive").count() == 1


def test_column_names_split_at_first_colon(spark):
    df = spark.createDataFrame([("1", "people", "a:b", "v", None, T0), ("1", "people", "a", "w", None, T0)], SCHEMA)
    got = ops.scan(df, ["people:a:b"]).collect()
    assert [(r["family"], r["qualifier"]) for r in got] == [("people", "a:b")]
    assert ops.parse_columns(["people:a:b", "acct:"]) == [("people", "a:b"), ("acct", "")]


def test_totals_fail_on_overflow(spark, families, out):
    big = spark.createDataFrame([("1", "people", "age", "9223372036854775807", None, T0),
                                 ("2", "people", "age", "1", None, T0)], SCHEMA)
    with pytest.raises(plans.TotalsError):
        plans.run_cell_totals(spark, big, families, f"{out}/result")
    from ledgerflow.sinks.versioned import VersionedTable
    assert VersionedTable(spark, f"{out}/result", plans.CELL_SCHEMA).latest_version() is None


def test_only_the_whole_total_may_overflow(spark):
    values = ["9223372036854775807", "5", "-9"]
    for order in (values, values[::-1], values[1:] + values[:1]):
        df = spark.createDataFrame([("age", v) for v in order], "qualifier string, value string").coalesce(1)
        assert ops.integer_text_total(df, "qualifier").first()["total"] == 9223372036854775803
    df = spark.createDataFrame([("age", v) for v in values[:2]], "qualifier string, value string")
    assert ops.integer_text_total(df, "qualifier").first()["total"] is None


def test_latest_put_wins_by_time_then_id(spark, cells, families):
    t = dt.datetime(2018, 7, 1)
    muts = spark.createDataFrame([
        (5, "put", "3", "people", "age", "first", t),
        (4, "put", "3", "people", "age", "second", t + dt.timedelta(seconds=1)),
        (7, "put", "3", "people", "age", "third", t + dt.timedelta(seconds=1)),
    ], MUT_SCHEMA)
    valid = ops.valid_mutations(ops.classify_mutations(muts, families, "demo:people"))
    got = ops.upsert(ops.latest_cells(cells), valid).where((F.col("row_key") == "3") & (F.col("qualifier") == "age"))
    assert [r["value"] for r in got.collect()] == ["third"]


def test_keys_at_and_large_offsets(spark, out):
    keys = spark.createDataFrame([(str(i),) for i in range(1, 1001)], "row_key string")
    ordered = sorted(str(i) for i in range(1, 1001))
    places = [1, 2, 500, 999, 1000]
    assert ops.keys_at(keys, [*places, 0, 1001], f"{out}/k") == [*(ordered[i - 1] for i in places), None, None]
    cells = keys.select("row_key", F.lit("people").alias("family"), F.lit("age").alias("qualifier"),
                        F.lit("1").alias("value"), F.lit(None).cast("string").alias("tags"),
                        F.lit(T0).alias("cell_ts"))
    rest = ops.page(cells, 990, 0, f"{out}/p1")
    assert keys_of(rest) == sorted(ordered[990:])
    window = ops.page(cells, 500, 20, f"{out}/p2")
    assert keys_of(window) == sorted(ordered[500:520])
    assert ops.page(cells, 5000, 0, f"{out}/p3").count() == 0


def test_family_check(spark, families):
    t = dt.datetime(2018, 7, 1)
    muts = spark.createDataFrame([
        (1, "put", "1", "people", "age", "1", t), (2, "put", "1", "legacy", "x", "1", t),
        (3, "put", "1", None, "x", "1", t), (4, "delete_row", "1", None, None, None, t),
    ], MUT_SCHEMA)
    listed = sorted(tuple(r) for r in ops.classify_mutations(muts, families, "demo:people").collect())
    assert [r[-1] is None for r in listed] == [True, False, False, True]


def test_keys_at_without_keys(spark, out):
    empty = spark.createDataFrame([], "row_key string")
    assert ops.keys_at(empty, [1], f"{out}/none") == [None]


def test_totals_as_one_row(spark, cells, families, out):
    put = plans.run_cell_totals(spark, cells, families, f"{out}/result")
    row = ops.cells_as_rows(put, ["total_age", "total_height"]).collect()
    assert [(r["row_key"], r["total_age"], r["total_height"]) for r in row] == [("1", "96", "345")]


def test_a_value_that_ends_in_a_line_break_is_no_integer(spark):
    values = spark.createDataFrame([("age", "12\n"), ("age", " 7 ")], "label string, value string")
    row = ops.integer_text_total(values, "label").first()
    assert (row["cells"], row["bad"], row["total"]) == (2, 1, 7)
