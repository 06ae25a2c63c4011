"""Price correlations equal numpy's, in any number of blocks."""

import math
import random

import numpy as np
import pytest

from ledgerflow.operators.correlations import price_correlations

SCHEMA = "symbol string, day string, price_change double"


def pairs_of(df):
    return {(r["first_symbol"], r["second_symbol"]): (r["days"], r["correlation"]) for r in df.collect()}


def test_correlations_equal_numpy(spark):
    # Made-up changes with gaps; "flat" never varies, and names differ in case, spaces and script.
    rng = random.Random(3)
    names = ["a", "A", "a ", "", "flat", "é", "中", *(f"s{i}" for i in range(12))]
    rows = [(n, f"201801{d:02}", 0.5 if n == "flat" else rng.gauss(0, 1)) for n in names for d in range(1, 29) if rng.random() < 0.7]
    held = {n: {day: change for name, day, change in rows if name == n} for n in names}
    expected = {}
    for a in names:
        for b in names:
            days = sorted(held[a].keys() & held[b].keys())
            if a.encode() < b.encode() and len(days) >= 12:
                r = None if "flat" in (a, b) else np.corrcoef([held[a][d] for d in days], [held[b][d] for d in days])[0, 1]
                expected[a, b] = (len(days), r)
    history = spark.createDataFrame([*rows, ("a", "20180131", None), ("s1", "20180131", None)], SCHEMA)
    for block_size in (4, 100):
        got = pairs_of(price_correlations(history, 12, block_size))
        assert got.keys() == expected.keys()
        for pair, (days, r) in expected.items():
            assert got[pair][0] == days
            assert got[pair][1] is None if r is None else got[pair][1] == pytest.approx(r, abs=1e-12)


def test_large_and_few_changes(spark):
    rows = [(n, f"2018010{d}", f * d * d) for n, f in (("up", 1e12), ("down", -1e-6), ("one", 1.0)) for d in range(1, 6) if n != "one" or d == 3]
    got = pairs_of(price_correlations(spark.createDataFrame(rows, SCHEMA), 1))
    assert math.isclose(got["down", "up"][1], -1.0) and got["one", "up"] == (1, None)
    assert price_correlations(spark.createDataFrame([], SCHEMA)).isEmpty()
