"""Structured Streaming jobs over log lines."""

from ledgerflow.streaming.logs import (
    error_counts_by_host_minute,
    matching,
    read_line_stream,
    run_error_counts,
    run_error_watch,
    run_line_ingest,
)

__all__ = [
    "error_counts_by_host_minute",
    "matching",
    "read_line_stream",
    "run_error_counts",
    "run_error_watch",
    "run_line_ingest",
]
