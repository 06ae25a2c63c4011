"""Tick and daily-bar jobs and queries."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import formats
from ledgerflow.operators import stocks as ops
from ledgerflow.operators.correlations import price_correlations
from ledgerflow.schemas import BAR_COLUMNS, BAR_JSON_FIELDS, from_json_fields, to_json_fields
from ledgerflow.session import epoch_millis, run_folder
from ledgerflow.sinks.versioned import Published
from ledgerflow.sinks.writers import write_json_records, write_text_lines
from ledgerflow.sources.lines import read_line_table
from ledgerflow.sources.records import read_bars_json
from ledgerflow.sources.ticks import is_header, parse_ticks, tick_lines_to_ticks
from ledgerflow.plans.tables import table_path

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("trade_price", T.DoubleType()),
        T.StructField("price_change", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("turnover", T.DoubleType()),
    ]
)

STORE_COMMIT_SCHEMA = "version bigint, tag string, committed_ms bigint, whole boolean"


def tick_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``tick_lines`` table."""
    return read_line_table(spark, table_path(tables_dir, "tick_lines"))


def tick_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid tick line as a typed tick; header lines dropped wherever they occur."""
    return tick_lines_to_ticks(tick_lines(spark, tables_dir))[0]


def tick_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header lines dropped from the tick files, wherever they occur."""
    return tick_lines(spark, tables_dir).where(is_header(F.col("value")))


def tick_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are neither headers nor valid ticks, unchanged, with a reason."""
    return tick_lines_to_ticks(tick_lines(spark, tables_dir))[1]


def tick_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks that arrived in a later day's file than their own trading day."""
    parsed = parse_ticks(tick_lines(spark, tables_dir)).where(F.col("valid"))
    return ops.late_ticks(parsed)


def stock_bars_for_symbol(spark: SparkSession, tables_dir: str, symbol: str = "K00001") -> DataFrame:
    """Daily bars of one symbol (exact match).

    The symbol is the text before the first comma, so only lines starting with ``symbol + ','``
    are read from the Parquet scan; the exact comparison follows parsing.
    """
    lines = tick_lines(spark, tables_dir).where(F.col("value").startswith(symbol + ","))
    ticks = tick_lines_to_ticks(lines)[0].where(F.col("symbol") == F.lit(symbol))
    return ops.daily_bars(ticks)


def bars_json(bars: DataFrame) -> DataFrame:
    """Bars in their JSON field names."""
    return to_json_fields(bars, BAR_JSON_FIELDS)


def run_stock_bar_job(lines: DataFrame, bars_out: str, rejects_out: str) -> int:
    """Tick lines to daily bar JSON lines that replace the previous output; rejects quarantined.

    Each run publishes a new version under ``bars_out`` (and ``rejects_out``); readers take the
    latest, so the old bars stop being read without being deleted. Returns the bar version.
    """
    spark = lines.sparkSession
    ticks, rejects = tick_lines_to_ticks(lines)
    Published(spark, rejects_out).publish(lambda folder: write_json_records(rejects, folder))
    bars = bars_json(ops.daily_bars(ticks))
    return Published(spark, bars_out).publish(lambda folder: write_json_records(bars, folder))


def current_bars_folder(spark: SparkSession, bars_dir: str) -> str:
    """The folder of the bar JSON lines currently published under ``bars_dir``."""
    folder = Published(spark, bars_dir).folder()
    if folder is None:
        raise FileNotFoundError(f"no bars have been published under {bars_dir}")
    return folder


def read_written_bars(spark: SparkSession, bars_dir: str) -> DataFrame:
    """The currently published bar JSON lines back to bar columns."""
    return from_json_fields(read_bars_json(spark, current_bars_folder(spark, bars_dir)), BAR_JSON_FIELDS)


def stock_bar_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Runs the daily bar job and returns the written bars read back."""
    output = output or run_folder(spark, "stock_bar_job")
    run_stock_bar_job(tick_lines(spark, tables_dir), f"{output}/bars", f"{output}/rejects")
    return read_written_bars(spark, f"{output}/bars")


def run_stock_day_search(spark: SparkSession, bars_dir: str, day: str, out: str) -> DataFrame:
    """Bars of one day from the bar folder, written as bracketed lines; the day is bound text."""
    bars = read_bars_json(spark, current_bars_folder(spark, bars_dir))
    found = spark.sql("SELECT * FROM {bars} WHERE `timestamp` = :day", args={"day": day}, bars=bars)
    found = from_json_fields(found, BAR_JSON_FIELDS)
    line = formats.bar_bracket_line(*[F.col(c) for c in BAR_COLUMNS])
    write_text_lines(found.select(line.alias("value")), out, mode="errorifexists")
    return found


def stock_day_search_job(spark: SparkSession, tables_dir: str, day: str = "20180206",
                         output: str | None = None) -> DataFrame:
    """Writes the bar folder, then the bars of one day as text lines; returns those bars."""
    output = output or run_folder(spark, "stock_day_search_job")
    run_stock_bar_job(tick_lines(spark, tables_dir), f"{output}/bars", f"{output}/rejects")
    return run_stock_day_search(spark, f"{output}/bars", day, f"{output}/found")


def price_quantile_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Writes a price summary per symbol and day, then monthly price quantiles made from these summaries."""
    output = output or run_folder(spark, "price_quantile_job")
    ops.price_summaries(tick_csv_ingest(spark, tables_dir)).write.mode("errorifexists").parquet(f"{output}/days")
    ops.month_quantiles(spark.read.parquet(f"{output}/days")).write.mode("errorifexists").parquet(f"{output}/months")
    return spark.read.parquet(f"{output}/months")


def run_price_history_job(lines: DataFrame, history_out: str, rejects_out: str) -> None:
    """Tick lines to the price history as Parquet; rejects quarantined. Fails if either folder exists."""
    ticks, rejects = tick_lines_to_ticks(lines)
    write_json_records(rejects, rejects_out, mode="errorifexists")
    ops.price_history(ticks).write.mode("errorifexists").parquet(history_out)


def price_history_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Opening, highest, lowest and closing prices per symbol and day, written and read back."""
    output = output or run_folder(spark, "price_history_job")
    run_price_history_job(tick_lines(spark, tables_dir), f"{output}/history", f"{output}/rejects")
    return spark.read.parquet(f"{output}/history")


def price_correlation_job(spark: SparkSession, tables_dir: str, min_days: int = 10, output: str | None = None) -> DataFrame:
    """Writes the price history, then how closely each pair of symbols moves together; returns these pairs read back."""
    output = output or run_folder(spark, "price_correlation_job")
    run_price_history_job(tick_lines(spark, tables_dir), f"{output}/history", f"{output}/rejects")
    pairs = price_correlations(spark.read.parquet(f"{output}/history"), min_days)
    pairs.write.mode("errorifexists").parquet(f"{output}/pairs")
    return spark.read.parquet(f"{output}/pairs")


class BarStore:
    """Daily bars kept current as tick files arrive; a merge reads nothing but the new files.

    Layout under ``path`` (nothing is ever overwritten or deleted):

    * ``bars/tag=<tag>``: partial bars, from the ticks that one merge took in
    * ``files/tag=<tag>``: the names of the files that it took in
    * ``commits``: one row per completed merge: ``version, tag, committed_ms, whole``

    The current bars combine the partial bars of all merges (minimum open, maximum price, added
    volume and turnover), so files may arrive in any order. :meth:`compact` writes the combined
    bars as a version marked ``whole``, and reads start from the latest of these. A merge that dies
    before its commit row leaves folders that no reader takes, and is simply redone. Of two merges
    that commit the same version, the first counts; the other's files are still new to the next.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, name: str, schema: T.StructType | str) -> DataFrame:
        """A folder of the store; no rows before anything was written there."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        """Completed merges: ``version, tag, whole``."""
        first = F.min_by(F.struct("tag", "whole"), "committed_ms").alias("first")
        return self._read("commits", STORE_COMMIT_SCHEMA).groupBy("version").agg(first).select("version", "first.*")

    def merged_files(self) -> DataFrame:
        """Files merged so far, with the version that took them in."""
        files = self._read("files", "src_file string, tag string")
        return files.join(self.commits(), "tag").select("src_file", "version")

    def committed_version(self) -> int | None:
        """The latest version whose merge completed."""
        return self.commits().agg(F.max("version")).first()[0]

    def current(self, version: int | None = None) -> DataFrame:
        """The bars as of ``version`` (default: the latest)."""
        commits = self.commits()
        if version is not None:
            commits = commits.where(F.col("version") <= version)
        start = commits.where("whole").agg(F.max("version")).first()[0] or 0
        live = commits.where(F.col("version") >= start)
        stored = self._read("bars", T.StructType([*BAR_SCHEMA.fields, T.StructField("tag", T.StringType())]))
        return ops.combine_bars(stored.join(live, "tag", "left_semi"))

    def _next(self) -> tuple[int, str]:
        version = (self.committed_version() or 0) + 1
        return version, f"{version:06d}-{uuid.uuid4().hex[:12]}"

    def _commit(self, bars: DataFrame, version: int, tag: str, whole: bool) -> int:
        """Write bars under their tag, then append the commit row."""
        bars.write.mode("errorifexists").parquet(f"{self.path}/bars/tag={tag}")
        row = self.spark.createDataFrame([(version, tag, epoch_millis(), whole)], STORE_COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return version

    def merge(self, lines: DataFrame) -> int | None:
        """Merge the tick lines of files not merged before; returns the new version, if any.

        All lines of a file arrive together. Lines that name no file count as one file.
        """
        version, tag = self._next()
        lines = lines.withColumn("src_file", F.coalesce("src_file", F.lit("")))
        new = lines.select("src_file").distinct().join(self.merged_files(), "src_file", "left_anti")
        new.write.mode("errorifexists").parquet(f"{self.path}/files/tag={tag}")
        new = self.spark.read.schema("src_file string").parquet(f"{self.path}/files/tag={tag}")
        if new.isEmpty():
            return None
        ticks, _ = tick_lines_to_ticks(lines.join(new, "src_file", "left_semi"))
        return self._commit(ops.daily_bars(ticks), version, tag, whole=False)

    def compact(self) -> int | None:
        """Write the current bars as one whole version, so that reads combine fewer parts."""
        version, tag = self._next()
        return self._commit(self.current(), version, tag, whole=True) if version > 1 else None


def stock_bar_incremental_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merges the tick files month by month of their file day, then one month again.

    The lines are first filed by month of arrival, and each merge reads its month only. Merging the
    first month a second time shows that re-delivered files change nothing. Returns the stored bars.
    """
    output = output or run_folder(spark, "stock_bar_incremental_merge")
    month = F.substring(ops.file_day(F.col("src_file")), 1, 6)
    tick_lines(spark, tables_dir).withColumn("month", month).write.partitionBy("month").parquet(f"{output}/arrivals")
    arrivals = spark.read.schema("line_id bigint, src_file string, value string, month string").parquet(f"{output}/arrivals")
    store = BarStore(spark, f"{output}/store")
    months = [r["month"] for r in arrivals.select("month").distinct().orderBy("month").collect()]
    for name in months + months[:1]:
        store.merge(arrivals.where(F.col("month").eqNullSafe(F.lit(name))).drop("month"))
    store.compact()
    return store.current()
