"""Watching log lines as a stream.

Lines land as files (Parquet tables of ``line_id, host, recv_ts, value``) in a folder and are
read with Spark's file stream source in one-second micro-batches. Progress is kept in a
checkpoint folder, so a stopped job restarts where it left off. Outputs are exactly once:

* plain ingest uses the file sink, whose own log makes each batch's files appear once;
* the error watch writes each micro-batch into a new folder and logs it, so a batch replayed
  after a failure adds nothing, and prints at most ten matches of each batch;
* error counts per host and minute are written for each micro-batch and added up when read, so
  the stream keeps no state and late lines count;
* incidents, runs of matches of one host without a long pause, are put together when read in the
  same way.

The keyword filter is a case-sensitive substring test, the same expression as in batch, so a
stream and a batch over the same lines give the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schemas import LOG_LINE_SCHEMA
from ledgerflow.session import epoch_millis, estimated_bytes

TRIGGER = "1 second"
PREVIEW_ROWS = 10


def stream_pattern(path: str) -> str:
    """A glob naming exactly ``path``, whether it is one Parquet file or a folder of them.

    The file stream source watches folders and globs; a glob whose last character is a class
    (``name.parque[t]``) matches the same path and lets a single landed file be streamed too.
    """
    path = path.rstrip("/")
    if path[-1] in "*?]}":
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of log lines from the Parquet files at ``source``."""
    reader = spark.readStream.schema(LOG_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_pattern(source))


def contains_keyword(value: Column, keyword: str = "error") -> Column:
    """Case-sensitive substring test: ``terrors`` matches ``error``, ``Error`` does not."""
    return value.contains(keyword)


def matching(lines: DataFrame, keyword: str = "error") -> DataFrame:
    """Lines whose value contains ``keyword``; works on batch and streaming DataFrames."""
    return lines.where(contains_keyword(F.col("value"), keyword)).select("line_id", "host", "recv_ts", "value")


def catch_up(query) -> None:
    """Let a query process what is there, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_line_ingest(spark: SparkSession, source: str, output: str, checkpoint: str,
                    until_caught_up: bool = True, max_files_per_trigger: int | None = None):
    """Copy every incoming line once into Parquet at ``output``.

    With ``until_caught_up`` the query processes what is there and stops; otherwise the running
    query is returned.
    """
    lines = read_line_stream(spark, source, max_files_per_trigger)
    query = (
        lines.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=TRIGGER)
        .outputMode("append")
        .start()
    )
    if until_caught_up:
        catch_up(query)
    return query


def preview_batch(batch: DataFrame, batch_id: int, rows: int = PREVIEW_ROWS) -> list:
    """Print the first ``rows`` matches of a micro-batch by ``line_id``; returns them.

    At most ``rows`` rows reach the driver, however large the batch.
    """
    first = batch.orderBy("line_id").limit(rows).collect()
    print(f"-------- batch {batch_id}: {len(first)} of the matches --------")
    for row in first:
        print(f"{row['line_id']}\t{row['host']}\t{row['recv_ts']}\t{row['value']}")
    return first


BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("attempt", T.StringType()),
        T.StructField("logged_ms", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


# One log entry: the attempt that completed and when; the batch number is its folder name.
LOG_ENTRY_SCHEMA = T.StructType(BATCH_LOG_SCHEMA.fields[:2])


SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("last_batch", T.LongType()),
        T.StructField("folder", T.StringType()),
    ]
)

# Bytes of batches that are put together into one file.
SEGMENT_FILE_BYTES = 256 << 20
# Consecutive batches whose folders lie together; a read lists at most two such groups if the output is compacted.
BATCHES_PER_GROUP = 1000


class BatchFolders:
    """Exactly-once micro-batch output without overwriting anything.

    Batch ``n`` is written to ``<output>/group=<g>/batch=<n>/attempt=<id>`` and then logged in
    ``<output>/_batches/group=<g>/batch=<n>``. A batch replayed after a restart finds its log folder and
    writes nothing (checking reads only that batch's folder, so the cost does not grow with the
    stream's age); a batch whose writer died before logging is written again under a new
    attempt, and readers only take logged attempts (the first logged one per batch).

    :meth:`compact` copies the batches since the last time into one folder of large files and logs it as a
    segment. Readers take the segments and the batches after them, so old batch folders are no longer listed;
    whoever owns the table may retire them. One compaction runs at a time, beside the stream or not.
    """

    def __init__(self, spark: SparkSession, output: str, batches_per_group: int = BATCHES_PER_GROUP):
        self.spark = spark
        self.output = output.rstrip("/")
        self.batches_per_group = batches_per_group

    def _read(self, schema: T.StructType, path: str) -> DataFrame | None:
        """The rows under ``path``, or None if it doesn't exist."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def _folder(self, batch_id: int) -> str:
        return f"group={batch_id // self.batches_per_group}/batch={batch_id}"

    def is_logged(self, batch_id: int) -> bool:
        entry = self._read(LOG_ENTRY_SCHEMA, f"{self.output}/_batches/{self._folder(batch_id)}")
        return entry is not None and not entry.isEmpty()

    def write(self, batch: DataFrame, batch_id: int) -> bool:
        """Write and log one micro-batch unless it is logged already; True when written."""
        if self.is_logged(batch_id):
            return False
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{self.output}/{self._folder(batch_id)}/attempt={attempt}")
        self.spark.createDataFrame([(attempt, epoch_millis())], LOG_ENTRY_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{self.output}/_batches/{self._folder(batch_id)}")
        return True

    def segments(self) -> tuple[int, list[str]]:
        """The last batch that has been compacted (-1 for none), and the folders of all segments."""
        log = self._read(SEGMENT_SCHEMA, f"{self.output}/_segments")
        rows = [] if log is None else log.collect()
        return max((r["last_batch"] for r in rows), default=-1), [r["folder"] for r in rows]

    def _recent(self, schema: T.StructType, after: int) -> tuple[DataFrame, DataFrame]:
        """Logged rows of the batches after ``after``, with their ``batch``, and the log itself."""
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
        rows, log = self.spark.createDataFrame([], full), self.spark.createDataFrame([], BATCH_LOG_SCHEMA)
        group = (after + 1) // self.batches_per_group
        while (logged := self._read(BATCH_LOG_SCHEMA, f"{self.output}/_batches/group={group}")) is not None:
            log = log.unionByName(logged)
            rows = rows.unionByName(self.spark.read.schema(full).parquet(f"{self.output}/group={group}"))
            group += 1
        log = log.where(F.col("batch") > after).groupBy("batch").agg(F.min_by("attempt", "logged_ms").alias("attempt"))
        return rows.join(log, ["batch", "attempt"], "left_semi").select(*schema.fieldNames(), "batch"), log

    def read(self, schema: T.StructType) -> DataFrame:
        """Rows of every logged batch, with their ``batch`` number."""
        compacted, folders = self.segments()
        recent, _ = self._recent(schema, compacted)
        if not folders:
            return recent
        whole = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        return recent.unionByName(self.spark.read.schema(whole).parquet(*folders))

    def compact(self, schema: T.StructType) -> bool:
        """Copy the batches logged since the last compaction into one segment; False if there are none.

        If it dies on the way, its folder is never read and the next one starts again.
        """
        compacted, _ = self.segments()
        recent, log = self._recent(schema, compacted)
        last = log.agg(F.max("batch")).first()[0]
        if last is None:
            return False
        folder = f"{self.output}/_compacted/{uuid.uuid4().hex[:12]}"
        rows = recent.where(F.col("batch") <= last)
        rows.repartition(max(1, (estimated_bytes(rows) or 0) // SEGMENT_FILE_BYTES)).write.mode("errorifexists").parquet(folder)
        self.spark.createDataFrame([(last, folder)], SEGMENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.output}/_segments")
        return True


def run_error_watch(spark: SparkSession, source: str, output: str, checkpoint: str,
                    keyword: str = "error", until_caught_up: bool = True,
                    max_files_per_trigger: int | None = None,
                    preview: Callable[[DataFrame, int], object] | None = preview_batch):
    """Keep the lines containing ``keyword``, append them to ``output``, preview each batch.

    Each micro-batch goes through :class:`BatchFolders`, so a batch replayed after a restart
    adds nothing and no line is lost or repeated.
    """
    matches = matching(read_line_stream(spark, source, max_files_per_trigger), keyword)
    folders = BatchFolders(spark, output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept for the write and the preview, so the micro-batch is read from its source once.
        batch = batch.persist()
        try:
            if folders.write(batch, batch_id) and preview is not None:
                preview(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        matches.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=TRIGGER)
        .start()
    )
    if until_caught_up:
        catch_up(query)
    return query


def read_error_watch(spark: SparkSession, output: str) -> DataFrame:
    """The lines written by :func:`run_error_watch`."""
    return BatchFolders(spark, output).read(LOG_LINE_SCHEMA).select("line_id", "host", "recv_ts", "value")


def error_counts_by_host_minute(lines: DataFrame, keyword: str = "error") -> DataFrame:
    """Matching lines counted per host and minute of arrival (``recv_ts``)."""
    return matching(lines, keyword).groupBy("host", F.date_trunc("minute", "recv_ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("error_lines")
    )


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("error_lines", T.LongType()),
    ]
)


def run_error_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                     keyword: str = "error", until_caught_up: bool = True,
                     max_files_per_trigger: int | None = None):
    """Maintain error counts per host and minute as batches arrive.

    Every micro-batch is counted by itself and writes its counts through :class:`BatchFolders`, so
    a batch replayed after a restart adds nothing; :func:`read_error_counts` adds them up.
    """
    folders = BatchFolders(spark, output)

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        folders.write(error_counts_by_host_minute(batch, keyword), batch_id)

    query = (
        read_line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write_counts)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=TRIGGER)
        .start()
    )
    if until_caught_up:
        catch_up(query)
    return query


def read_error_counts(spark: SparkSession, output: str) -> DataFrame:
    """The count of every host and minute over all batches written by :func:`run_error_counts`."""
    return BatchFolders(spark, output).read(COUNT_SCHEMA).groupBy("host", "minute").agg(F.sum("error_lines").alias("error_lines"))


SPAN_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("slot", T.LongType()),
        T.StructField("first_ts", T.TimestampType()),
        T.StructField("last_ts", T.TimestampType()),
        T.StructField("error_lines", T.LongType()),
    ]
)
INCIDENT_GAP = dt.timedelta(minutes=5)


def error_spans(lines: DataFrame, gap: dt.timedelta, keyword: str = "error") -> DataFrame:
    """Matching lines combined per host and time slot of length ``gap``.

    Matches of one slot are less than ``gap`` apart, so they always belong to one incident.
    """
    if gap <= dt.timedelta(0):
        raise ValueError("the gap between incidents must be positive")
    micros = F.unix_micros("recv_ts")
    slot = micros - F.pmod(micros, F.lit(gap // dt.timedelta(microseconds=1)))
    return matching(lines, keyword).groupBy("host", slot.alias("slot")).agg(
        F.min("recv_ts").alias("first_ts"), F.max("recv_ts").alias("last_ts"), F.count(F.lit(1)).alias("error_lines")
    )


def join_spans(spans: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Incidents (``host, first_ts, last_ts, error_lines``): spans of a host at most ``gap`` apart are one.

    Spans of different batches may overlap. They are combined per slot before the windows, which
    therefore hold one row per host and slot, however many lines a host sent.
    """
    slots = spans.groupBy("host", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("error_lines").alias("error_lines")
    )
    in_order = Window.partitionBy("host").orderBy("slot")
    starts = F.coalesce(F.col("first_ts") > F.lag("last_ts").over(in_order) + F.lit(gap), F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("long")).withColumn("incident", F.sum("starts").over(in_order))
    return numbered.groupBy("host", "incident").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("error_lines").alias("error_lines")
    ).drop("incident")


def run_error_incidents(spark: SparkSession, source: str, output: str, checkpoint: str, gap: dt.timedelta = INCIDENT_GAP,
                        keyword: str = "error", until_caught_up: bool = True, max_files_per_trigger: int | None = None):
    """Write every micro-batch's :func:`error_spans` through :class:`BatchFolders`.

    A batch replayed after a restart adds nothing. :func:`read_error_incidents` joins the spans, so
    lines may arrive late or in any order.
    """
    folders = BatchFolders(spark, output)

    def write_spans(batch: DataFrame, batch_id: int) -> None:
        folders.write(error_spans(batch, gap, keyword), batch_id)

    query = (
        read_line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write_spans)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=TRIGGER)
        .start()
    )
    if until_caught_up:
        catch_up(query)
    return query


def read_error_incidents(spark: SparkSession, output: str, gap: dt.timedelta = INCIDENT_GAP) -> DataFrame:
    """The incidents so far, open ones included; ``gap`` is the one that the stream ran with."""
    return join_spans(BatchFolders(spark, output).read(SPAN_SCHEMA), gap)


def batch_preview(lines: DataFrame, keyword: str = "error", rows: int = PREVIEW_ROWS) -> DataFrame:
    """For each one-second interval of arrival, its first ``rows`` matching lines by ``line_id``.

    ``row_number() <= rows`` lets Spark keep at most ``rows`` lines per interval in each task
    before the shuffle, so a busy second never gathers all its lines in one place.
    """
    matches = matching(lines, keyword).withColumn("batch_start", F.date_trunc("second", "recv_ts"))
    rank = F.row_number().over(Window.partitionBy("batch_start").orderBy("line_id"))
    return matches.withColumn("_rank", rank).where(F.col("_rank") <= rows).select("batch_start", "line_id", "value")
