"""Daily bars from trade ticks.

A daily bar summarises one symbol on one trading day: the **minimum** open price, the **maximum**
trade price, and the summed volume and turnover; ``price_change`` is always 0.0. These are not
first/last (OHLC) prices. Symbols compare exactly, so ``K00001`` and ``k00001`` differ. A tick
counts toward its own day (the first eight characters of its timestamp) whatever file it arrived
in. The aggregation is combined inside each task before the shuffle, so a symbol holding a large
share of all ticks costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import BAR_COLUMNS

# The only run of eight digits in a tick file's name is its trading day.
FILE_DAY_PATTERN = r"(?<![0-9])([0-9]{8})(?![0-9])"

# Prices that a summary keeps at its finest level; ranks are then off by about 0.2 percent.
PRICE_SUMMARY_SIZE = 1600


def daily_bars(ticks: DataFrame) -> DataFrame:
    """One bar per ``symbol, day``; every tick counted, repeated lines included."""
    return ticks.groupBy("symbol", "day").agg(
        F.min("open_price").alias("open_price"),
        F.max("trade_price").alias("trade_price"),
        F.lit(0.0).alias("price_change"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
    ).select(*BAR_COLUMNS)


def combine_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars of the same ``symbol, day`` (min, max, sums)."""
    return bars.groupBy("symbol", "day").agg(
        F.min("open_price").alias("open_price"),
        F.max("trade_price").alias("trade_price"),
        F.lit(0.0).alias("price_change"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
    ).select(*BAR_COLUMNS)


def price_history(ticks: DataFrame) -> DataFrame:
    """First, highest, lowest and last trade price per ``symbol, day``, and the change since the day before.

    A day's ticks are ordered by ``ts_text`` in byte order, equal ones by ``line_id``. ``price_change``
    is the last price less that of the symbol's latest earlier day with ticks, null on its first day.
    The ticks are combined within each task first; the window holds one row per symbol and day.
    """
    tick = F.struct("ts_text", "line_id", "trade_price")
    days = ticks.groupBy("symbol", "day").agg(
        F.min(tick)["trade_price"].alias("open_price"),
        F.max("trade_price").alias("high_price"),
        F.min("trade_price").alias("low_price"),
        F.max(tick)["trade_price"].alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
    )
    before = F.lag("close_price").over(Window.partitionBy("symbol").orderBy("day"))
    return days.withColumn("price_change", F.col("close_price") - before).select(
        "symbol", "day", "open_price", "high_price", "low_price", "close_price", "price_change", "volume", "turnover"
    )


def price_summaries(ticks: DataFrame, k: int = PRICE_SUMMARY_SIZE) -> DataFrame:
    """``symbol, day, ticks, prices``: a quantile sketch (KLL) of each day's trade prices, small and mergeable."""
    return ticks.groupBy("symbol", "day").agg(F.count("*").alias("ticks"), F.kll_sketch_agg_double("trade_price", k).alias("prices"))


def month_quantiles(summaries: DataFrame, k: int = PRICE_SUMMARY_SIZE) -> DataFrame:
    """``symbol, month, ticks, p05, p25, p50, p75, p95`` from daily :func:`price_summaries`, merged in any order.

    Each quantile is a price that was paid. Its rank is off by well under one percent of the month's ticks.
    """
    months = summaries.groupBy("symbol", F.substring("day", 1, 6).alias("month")).agg(
        F.sum("ticks").alias("ticks"), F.kll_merge_agg_double("prices", k).alias("prices")
    )
    quantiles = [F.kll_sketch_get_quantile_double("prices", F.lit(q / 100)).alias(f"p{q:02}") for q in (5, 25, 50, 75, 95)]
    return months.select("symbol", "month", "ticks", *quantiles)


def file_day(src_file):
    """The trading day named by a tick file: its only run of eight digits."""
    return F.regexp_extract(src_file, FILE_DAY_PATTERN, 1)


def late_ticks(ticks_with_files: DataFrame) -> DataFrame:
    """Ticks whose own day differs from the day of the file they arrived in."""
    fd = file_day(F.col("src_file"))
    return ticks_with_files.select(
        "line_id", "src_file", "symbol", "day", fd.alias("file_day")
    ).where(F.col("day") != F.col("file_day"))
