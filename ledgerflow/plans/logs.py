"""Log stream jobs and queries.

The ``log_lines`` table is the landing place of the stream: the file stream source picks up its
files (a Parquet file, or a folder of them as more arrive) in one-second micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import run_folder
from ledgerflow.streaming import logs as stream
from ledgerflow.streaming import silences
from ledgerflow.plans.tables import read_table, table_path


def stream_line_source(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Ingests every log line once through a checkpointed stream; returns what it wrote.

    The stream runs, stops, and is started again from its checkpoint, which must add nothing.
    """
    output = output or run_folder(spark, "stream_line_source")
    source = table_path(tables_dir, "log_lines")
    for _ in range(2):
        stream.run_line_ingest(spark, source, f"{output}/lines", f"{output}/checkpoint")
    return spark.read.parquet(f"{output}/lines").select("line_id", "host", "recv_ts", "value")


def error_log_stream_job(spark: SparkSession, tables_dir: str, keyword: str = "error",
                         output: str | None = None) -> DataFrame:
    """The log watch: lines containing ``keyword``, run, stopped and restarted from its checkpoint."""
    output = output or run_folder(spark, "error_log_stream_job")
    source = table_path(tables_dir, "log_lines")
    for _ in range(2):
        stream.run_error_watch(spark, source, f"{output}/matches", f"{output}/checkpoint", keyword)
    return stream.read_error_watch(spark, f"{output}/matches")


def error_counts_by_host_minute(spark: SparkSession, tables_dir: str, keyword: str = "error",
                                output: str | None = None) -> DataFrame:
    """Error lines per host and arrival minute, maintained by a checkpointed stream."""
    output = output or run_folder(spark, "error_counts_by_host_minute")
    source = table_path(tables_dir, "log_lines")
    for _ in range(2):
        stream.run_error_counts(spark, source, f"{output}/counts", f"{output}/checkpoint", keyword)
    return stream.read_error_counts(spark, f"{output}/counts")


def error_incidents(spark: SparkSession, tables_dir: str, gap: dt.timedelta = stream.INCIDENT_GAP,
                    keyword: str = "error", output: str | None = None) -> DataFrame:
    """Runs of error lines per host without a pause longer than ``gap``, gathered by a checkpointed stream."""
    output = output or run_folder(spark, "error_incidents")
    source = table_path(tables_dir, "log_lines")
    for _ in range(2):
        stream.run_error_incidents(spark, source, f"{output}/spans", f"{output}/checkpoint", gap, keyword)
    return stream.read_error_incidents(spark, f"{output}/spans", gap)


def host_silences(spark: SparkSession, tables_dir: str, gap: dt.timedelta = silences.SILENCE_GAP, output: str | None = None) -> DataFrame:
    """Times at which a host logged nothing for longer than ``gap``, from the alerts of a checkpointed watch."""
    output = output or run_folder(spark, "host_silences")
    source = table_path(tables_dir, "log_lines")
    for _ in range(2):
        silences.run_silence_watch(spark, source, f"{output}/alerts", f"{output}/checkpoint", gap)
    return silences.read_silences(spark, f"{output}/alerts")


def stream_batch_preview(spark: SparkSession, tables_dir: str, keyword: str = "error") -> DataFrame:
    """The first ten matching lines of each one-second interval of arrival."""
    return stream.batch_preview(read_table(spark, tables_dir, "log_lines"), keyword)
