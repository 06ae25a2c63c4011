import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.schemas import LOG_LINE_SCHEMA
from ledgerflow.streaming import logs as stream

T0 = dt.datetime(2018, 2, 6, 0, 0, 0)


# Log lines in these tests are made up.
def log_rows(start, values, host="h1", step_ms=100):
    return [(start + i, host, T0 + dt.timedelta(milliseconds=(start + i) * step_ms), v) for i, v in enumerate(values)]


def test_keyword_filter_is_case_sensitive(spark):
    df = spark.createDataFrame(log_rows(0, ["an error", "Error", "terrors", "ok", "ERROR", "", "error_count=0", "错误"]),
                               LOG_LINE_SCHEMA)
    assert [r["line_id"] for r in stream.matching(df).orderBy("line_id").collect()] == [0, 2, 6]


def test_stream_restart_is_exactly_once(spark, out):
    land = f"{out}/landing"
    first = log_rows(0, ["error a", "fine", "error b"])
    second = log_rows(3, ["error c", "terrors", "Error"])
    spark.createDataFrame(first, LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{land}/part=1")
    stream.run_error_watch(spark, f"{land}/*", f"{out}/m", f"{out}/ck", preview=None)
    stream.run_line_ingest(spark, f"{land}/*", f"{out}/all", f"{out}/ck2")
    spark.createDataFrame(second, LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{land}/part=2")
    stream.run_error_watch(spark, f"{land}/*", f"{out}/m", f"{out}/ck", preview=None)
    stream.run_error_watch(spark, f"{land}/*", f"{out}/m", f"{out}/ck", preview=None)
    stream.run_line_ingest(spark, f"{land}/*", f"{out}/all", f"{out}/ck2")
    got = sorted(r["line_id"] for r in stream.read_error_watch(spark, f"{out}/m").collect())
    assert got == [0, 2, 3, 4]
    assert sorted(r["line_id"] for r in spark.read.parquet(f"{out}/all").collect()) == list(range(6))
    batch = stream.matching(spark.createDataFrame(first + second, LOG_LINE_SCHEMA))
    assert sorted(r["line_id"] for r in batch.collect()) == got


def test_error_counts_stream_equals_batch(spark, out):
    land = f"{out}/landing"
    rows = log_rows(0, ["error"] * 5 + ["ok"] * 3, step_ms=20000) + log_rows(100, ["error x"] * 4, host="h2")
    spark.createDataFrame(rows[:6], LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{land}/p=1")
    stream.run_error_counts(spark, f"{land}/*", f"{out}/c", f"{out}/ck")
    spark.createDataFrame(rows[6:], LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{land}/p=2")
    stream.run_error_counts(spark, f"{land}/*", f"{out}/c", f"{out}/ck")
    stream.run_error_counts(spark, f"{land}/*", f"{out}/c", f"{out}/ck")
    got = {(r["host"], r["minute"]): r["error_lines"] for r in stream.read_error_counts(spark, f"{out}/c").collect()}
    want = {(r["host"], r["minute"]): r["error_lines"]
            for r in stream.error_counts_by_host_minute(spark.createDataFrame(rows, LOG_LINE_SCHEMA)).collect()}
    assert got == want and sum(got.values()) == 9


def test_late_lines_count_and_no_state_is_kept(spark, out):
    for part, day in enumerate([0, 3, 0]):
        rows = [(part, "h1", T0 + dt.timedelta(days=day), "error")]
        spark.createDataFrame(rows, LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{out}/landing/p={part}")
        query = stream.run_error_counts(spark, f"{out}/landing/*", f"{out}/c", f"{out}/ck")
        assert not query.lastProgress["stateOperators"]
    assert sorted(r["error_lines"] for r in stream.read_error_counts(spark, f"{out}/c").collect()) == [1, 2]


def test_batch_preview_keeps_first_ten(spark):
    rows = log_rows(0, ["error"] * 12, step_ms=10) + log_rows(50, ["error", "ok"], step_ms=100)
    preview = stream.batch_preview(spark.createDataFrame(rows, LOG_LINE_SCHEMA))
    first = preview.where(F.col("batch_start") == F.lit(T0)).collect()
    assert sorted(r["line_id"] for r in first) == list(range(10))
    assert preview.count() == 11


def test_stream_pattern():
    assert stream.stream_pattern("/a/log_lines.parquet") == "/a/log_lines.parque[t]"
    assert stream.stream_pattern("/a/b/*") == "/a/b/*"


def test_batch_folders_ignore_unlogged_attempts(spark, out):
    folders = stream.BatchFolders(spark, f"{out}/o")
    first = spark.createDataFrame(log_rows(0, ["error a"]), LOG_LINE_SCHEMA)
    assert folders.write(first, 0) is True
    assert folders.write(first, 0) is False
    # an attempt whose writer died before logging it
    spark.createDataFrame(log_rows(1, ["error b"]), LOG_LINE_SCHEMA).write.parquet(f"{out}/o/group=0/batch=1/attempt=dead")
    assert [r["line_id"] for r in folders.read(LOG_LINE_SCHEMA).collect()] == [0]
    assert folders.write(spark.createDataFrame(log_rows(1, ["error b"]), LOG_LINE_SCHEMA), 1) is True
    assert sorted(r["line_id"] for r in folders.read(LOG_LINE_SCHEMA).collect()) == [0, 1]


def test_compaction_keeps_reads_short(spark, out, monkeypatch):
    def folders():
        return stream.BatchFolders(spark, f"{out}/o", batches_per_group=3)

    def line(number):
        return spark.createDataFrame(log_rows(number, ["error"]), LOG_LINE_SCHEMA).coalesce(1)

    def found():
        rows = folders().read(LOG_LINE_SCHEMA)
        return sorted((r["line_id"], r["batch"]) for r in rows.collect()), len(rows.inputFiles())

    assert folders().compact(LOG_LINE_SCHEMA) is False
    for number in range(7):
        folders().write(line(number), number)
    before, files = found()
    assert before == [(i, i) for i in range(7)] and files == 14  # a data file and a log entry each
    # A compaction that dies before it is logged changes nothing.
    with monkeypatch.context() as broken:
        broken.setattr(stream, "SEGMENT_SCHEMA", "no schema")
        with pytest.raises(Exception):
            folders().compact(LOG_LINE_SCHEMA)
    assert found() == (before, 14)
    assert folders().compact(LOG_LINE_SCHEMA) is True and folders().compact(LOG_LINE_SCHEMA) is False
    assert found() == (before, 3)  # one segment, and the newest group, whose batch is skipped
    assert folders().write(line(99), 6) is False  # a replayed batch is still known
    for number in range(7, 10):
        folders().write(line(number), number)
    assert found()[0] == [(i, i) for i in range(10)]
    assert folders().compact(LOG_LINE_SCHEMA) is True
    assert found() == ([(i, i) for i in range(10)], 4)


def test_watch_reads_a_table_folder(spark, out):
    from ledgerflow.plans import logs as log_plans
    rows = log_rows(0, ["error 1", "ok", "terrors", "Error"])
    spark.createDataFrame(rows, LOG_LINE_SCHEMA).repartition(2).write.parquet(f"{out}/tables/log_lines.parquet")
    got = log_plans.error_log_stream_job(spark, f"{out}/tables", output=f"{out}/w")
    assert sorted(r["line_id"] for r in got.collect()) == [0, 2]
    everything = log_plans.stream_line_source(spark, f"{out}/tables", output=f"{out}/all")
    assert everything.count() == 4


def test_incidents_end_at_long_pauses_in_any_order_of_arrival(spark, out):
    minutes = {"h1": [0, 5, 9, 15, 30], "h2": [4]}
    rows = [(m, host, T0 + dt.timedelta(minutes=m), "error") for host, times in minutes.items() for m in times]
    for part, some in enumerate([rows[3:], rows[:1] + rows[2:3], rows[1:2]]):
        spark.createDataFrame(some, LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{out}/landing/p={part}")
        for _ in range(2):
            stream.run_error_incidents(spark, f"{out}/landing/*", f"{out}/s", f"{out}/ck")
    found = stream.read_error_incidents(spark, f"{out}/s").collect()
    minute = lambda t: (t - T0) // dt.timedelta(minutes=1)
    assert sorted((r["host"], minute(r["first_ts"]), minute(r["last_ts"]), r["error_lines"]) for r in found) == [
        ("h1", 0, 9, 3), ("h1", 15, 15, 1), ("h1", 30, 30, 1), ("h2", 4, 4, 1),
    ]
