"""Hosts that fall silent, watched over the log stream with keyed state and event-time timers.

A host's state is the list of its active spans: lines at most ``gap`` apart belong to one. A timer per
host raises an alert when the stream's time has moved more than ``gap`` past the host's last line. When
the host logs again, or a late line fills or splits a silence, the alert is corrected by a further row.
:func:`read_silences` takes the last word on each silence, so the order and batching of the lines don't
matter as long as none is later than ``lateness``.

Spark offers this kind of state to Python functions only. Every task reduces its lines to spans first,
so a busy host sends a few rows to its state, however many lines it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerflow.streaming.logs import TRIGGER, BatchFolders, catch_up, read_line_stream

SILENCE_GAP = dt.timedelta(minutes=1)
#: Lines that are this much older than the newest line are still taken into account.
LATENESS = dt.timedelta(days=7)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("last_ts", T.TimestampType()),
        T.StructField("resumed_ts", T.TimestampType()),
        T.StructField("withdrawn", T.BooleanType()),
    ]
)
MICROSECOND = dt.timedelta(microseconds=1)

Span = tuple[int, int]


def spans_of_lines(gap: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """First and last line per host and time slot of length ``gap`` (microseconds), for each batch of lines."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lines in batches:
            slots = lines.groupby([lines["host"], lines["ts"] // gap], sort=False)["ts"]
            yield slots.agg(["min", "max"]).reset_index(level="host").rename(columns={"min": "first", "max": "last"})

    return reduce


def join_spans(spans: list[Span], gap: int) -> list[Span]:
    """Spans in order, those at most ``gap`` apart joined."""
    joined: list[Span] = []
    for first, last in sorted(spans):
        if joined and first - joined[-1][1] <= gap:
            joined[-1] = joined[-1][0], max(last, joined[-1][1])
        else:
            joined.append((first, last))
    return joined


def silences(spans: list[Span], silent_now: bool) -> dict[int, int | None]:
    """The end of each silence, or None for one that goes on, by the time of the last line before it."""
    found: dict[int, int | None] = {before[1]: after[0] for before, after in zip(spans, spans[1:])}
    if silent_now and spans:
        found[spans[-1][1]] = None
    return found


def host_watcher(gap: int, lateness: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The state function of one host: emits every silence that is new, has ended or is withdrawn."""
    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        firsts, lasts, silent = state.get if state.exists else ([], [], False)
        spans = list(zip(firsts, lasts))
        known = silences(spans, silent)
        watermark = state.getCurrentWatermarkMs()
        if state.hasTimedOut:
            silent = True
        else:
            for batch in batches:
                spans = join_spans(spans + list(zip(batch["first"].tolist(), batch["last"].tolist())), gap)
            # The watermark lags the stream's time by the lateness, and so does the timer.
            timer = (spans[-1][1] + gap - lateness) // 1000
            silent = 0 < watermark and timer < watermark
            if not silent:
                state.setTimeoutTimestamp(max(timer, watermark + 1, 1))
        now = silences(spans, silent)
        # No line can change what lies before the watermark.
        old = sum(last < watermark * 1000 for _, last in spans[:-1])
        kept = spans[max(old - 1, 0) :]
        state.update(([first for first, _ in kept], [last for _, last in kept], silent))
        changes = [(last, end, False) for last, end in now.items() if last not in known or known[last] != end]
        changes += [(last, None, True) for last in known if last not in now]
        if changes:
            last_ts, resumed_ts, withdrawn = zip(*changes)
            yield pd.DataFrame({
                "host": key[0], "last": last_ts, "resumed": pd.array(resumed_ts, dtype="Int64"), "withdrawn": withdrawn
            })

    return watch


def run_silence_watch(spark: SparkSession, source: str, output: str, checkpoint: str, gap: dt.timedelta = SILENCE_GAP,
                      lateness: dt.timedelta = LATENESS, until_caught_up: bool = True, max_files_per_trigger: int | None = None):
    """Watch the stream for hosts that stop logging and write alerts through :class:`BatchFolders`.

    State and timers live in the checkpoint, so a restarted watch raises no alert again. Any line is a
    sign of life. Timers count in milliseconds.
    """
    if gap <= dt.timedelta(0):
        raise ValueError("the gap must be positive")
    pause, late = gap // MICROSECOND, lateness // MICROSECOND
    seen = (
        read_line_stream(spark, source, max_files_per_trigger)
        .select("host", F.unix_micros("recv_ts").alias("ts"))
        .mapInPandas(spans_of_lines(pause), "host string, first long, last long")
        .withColumn("seen", F.timestamp_micros("last"))
        .withWatermark("seen", f"{late} microseconds")
    )
    alerts = seen.groupBy("host").applyInPandasWithState(
        host_watcher(pause, late), "host string, last long, resumed long, withdrawn boolean",
        "firsts array<long>, lasts array<long>, silent boolean", "update", GroupStateTimeout.EventTimeTimeout,
    )
    folders = BatchFolders(spark, output)

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        times = F.timestamp_micros("last").alias("last_ts"), F.timestamp_micros("resumed").alias("resumed_ts")
        folders.write(batch.select("host", *times, "withdrawn"), batch_id)

    query = (
        alerts.writeStream.foreachBatch(write_alerts)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=TRIGGER)
        .start()
    )
    if until_caught_up:
        catch_up(query)
    return query


def read_silences(spark: SparkSession, output: str) -> DataFrame:
    """Every silence so far: ``host``, ``last_ts`` before it and ``resumed_ts``, null while it goes on."""
    word = F.max_by(F.struct("resumed_ts", "withdrawn"), "batch").alias("word")
    latest = BatchFolders(spark, output).read(ALERT_SCHEMA).groupBy("host", "last_ts").agg(word)
    return latest.where("NOT word.withdrawn").select("host", "last_ts", "word.resumed_ts")
