"""The change history of cells equals a plain loop over the change log."""

import datetime as dt
import random

from ledgerflow.operators import cells as ops

T0 = dt.datetime(2018, 7, 1)
CELLS = "row_key string, family string, qualifier string, value string, tags string, cell_ts timestamp"
MUTATIONS = "mut_id bigint, op string, row_key string, family string, qualifier string, value string, mut_ts timestamp"


def replayed(stored, log):
    """Applies the log one mutation after another and notes every change."""
    state = {(r[0], r[1], r[2]): r[3] for r in stored}
    changes = []
    for number, op, row, family, qualifier, value, at in sorted(log, key=lambda m: (m[6], m[0])):
        if op == "delete_row":
            touched = [cell for cell in state if cell[0] == row]
        else:
            touched = [(row, family, qualifier)] if op == "put" or (row, family, qualifier) in state else []
        for cell in touched:
            changes.append((number, at, *cell, state.pop(cell, None), value if op == "put" else None))
            if op == "put":
                state[cell] = value
    return changes


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_history_equals_a_loop(spark):
    # Made-up rows: few keys and times, so that deletes, ties and returning cells are frequent.
    rng = random.Random(5)
    stored = [(row, "people", name, rng.choice(["", "x"]), None, T0) for row in "abc" for name in ("age", "sex")]
    log = []
    for number in range(400):
        op = rng.choice(["put", "put", "delete_column", "delete_row"])
        row = rng.choice("aaaabcd")
        name = None if op == "delete_row" else rng.choice(["age", "sex", "nick"])
        value = rng.choice(["", "1", "2"]) if op != "delete_row" else None
        log.append((number, op, row, name and "people", name, value, T0 + dt.timedelta(hours=rng.randrange(200))))
    cells, valid = spark.createDataFrame(stored, CELLS), spark.createDataFrame(log, MUTATIONS)
    expected = sorted(replayed(stored, log), key=repr)
    for length in (dt.timedelta(hours=5), dt.timedelta(days=900)):
        assert as_rows(ops.change_history(cells, valid, length)) == expected


def test_history_of_an_empty_log_or_table(spark):
    cells, valid = spark.createDataFrame([], CELLS), spark.createDataFrame([], MUTATIONS)
    assert ops.change_history(cells, valid).isEmpty()
    put = [(1, "put", "a", "people", "age", "7", T0), (2, "delete_row", "a", None, None, None, T0)]
    history = ops.change_history(cells, spark.createDataFrame(put, MUTATIONS))
    assert as_rows(history) == [(1, T0, "a", "people", "age", None, "7"), (2, T0, "a", "people", "age", "7", None)]
