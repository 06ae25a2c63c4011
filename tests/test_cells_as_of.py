"""Cells as they were at a time, against a plain search. All cells and lookups are made up."""

import datetime as dt
import random

import pytest

from ledgerflow.operators.cells import cells_as_of, latest_cells

T0 = dt.datetime(2017, 1, 1)
CELLS = "row_key string, family string, qualifier string, value string, tags string, cell_ts timestamp"
LOOKUPS = "lookup_id long, row_key string, asked_ts timestamp"


@pytest.fixture(scope="module")
def versions():
    """Row ``hot`` has most versions; names differ in case and blanks only, and values may be empty."""
    rng = random.Random(3)
    keys = [(r, f, q) for r in ("hot", "hot", "hot", "1", "1 ", "a", "A") for f, q in (("people", "age"), ("people", "Age"), ("acct", "age"))]
    rows = {(*rng.choice(keys), T0 + dt.timedelta(hours=rng.randrange(2000))) for _ in range(500)}
    return [(r, f, q, rng.choice(["", "x", str(i)]), None, ts) for i, (r, f, q, ts) in enumerate(sorted(rows))]


@pytest.mark.parametrize("slice_length", [dt.timedelta(days=1), dt.timedelta(days=400), dt.timedelta(minutes=50)])
def test_latest_version_not_after_the_time_asked_for(spark, versions, slice_length):
    rng = random.Random(4)
    lookups = [(i, rng.choice(["hot", "hot", "hot", "1", "1 ", "a", "A", "none"]), T0 + dt.timedelta(hours=rng.randrange(-50, 2500))) for i in range(300)]
    expected = set()
    for lookup_id, row_key, asked in lookups:
        held = {}
        for r, f, q, value, _, ts in versions:
            if r == row_key and ts <= asked and (held.get((f, q)) or (ts,))[0] <= ts:
                held[f, q] = ts, value
        expected |= {(lookup_id, row_key, asked, f, q, value, ts) for (f, q), (ts, value) in held.items()}
    found = cells_as_of(spark.createDataFrame(versions, CELLS), spark.createDataFrame(lookups, LOOKUPS), slice_length).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_after_all_versions_and_without_rows(spark, versions):
    cells = spark.createDataFrame(versions, CELLS)
    rows = [(1, "hot", T0 + dt.timedelta(days=999)), (2, "a", T0 - dt.timedelta(days=1))]
    found = cells_as_of(cells, spark.createDataFrame(rows, LOOKUPS)).collect()
    latest = latest_cells(cells).where("row_key = 'hot'").collect()
    assert {(r.family, r.qualifier, r.value, r.cell_ts) for r in found} == {(r.family, r.qualifier, r.value, r.cell_ts) for r in latest}
    assert cells_as_of(cells, spark.createDataFrame([], LOOKUPS)).isEmpty()
    assert cells_as_of(spark.createDataFrame([], CELLS), spark.createDataFrame(rows, LOOKUPS)).isEmpty()
