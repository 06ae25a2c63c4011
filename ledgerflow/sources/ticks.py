"""Trade tick CSV lines to typed ticks.

A tick line holds seven comma-separated fields, without quoting::

    symbol,yyyyMMddHHmmss,open,price,change,volume,amount

Lines starting with ``STOCK_NAME`` (exact case) are headers and are dropped wherever they occur,
since feeds repeat them mid-file. Fields after the seventh are ignored. The timestamp must have
at least eight characters, whose first eight are the trading day; the five numbers, with
surrounding spaces removed, must be finite decimal literals. Other lines are rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.numbers import DECIMAL_BODY, decimal_or_null, finite

HEADER_PREFIX = "STOCK_NAME"

# A whole valid tick line: symbol (no comma), a timestamp of at least eight characters, five
# numbers with optional surrounding spaces, then optionally more fields.
TICK_LINE_PATTERN = r"(?s)^[^,]*,[^,]{8,}(, *" + DECIMAL_BODY + r" *){5}(,.*)?\z"

NUMBER_COLUMNS = ["open_price", "trade_price", "price_change", "volume", "turnover"]

TICK_COLUMNS = [
    "line_id",
    "symbol",
    "ts_text",
    "day",
    "open_price",
    "trade_price",
    "price_change",
    "volume",
    "turnover",
]


def is_header(value: Column) -> Column:
    """True for header lines (they start with ``STOCK_NAME``, exact case)."""
    return value.startswith(HEADER_PREFIX)


def _field(i: int) -> Column:
    return F.split_part(F.col("value"), F.lit(","), F.lit(i))


def _number(i: int) -> Column:
    return F.trim(_field(i)).try_cast("double")


def _valid() -> Column:
    # One expression over all numbers, since a filter would split the line again for each of them.
    numbers = F.slice(F.split(F.col("value"), ",", 8), 3, 5)
    return F.col("value").rlike(TICK_LINE_PATTERN) & F.forall(numbers, lambda x: finite(F.trim(x).try_cast("double")))


def _reason() -> Column:
    fields = F.split(F.col("value"), ",", -1)
    bad_number = None
    for i in range(2, 7):
        term = decimal_or_null(F.trim(F.get(fields, i))).isNull()
        bad_number = term if bad_number is None else (bad_number | term)
    return (
        F.when(F.size(fields) < 7, F.lit("too few fields"))
        .when(F.length(F.get(fields, 1)) < 8, F.lit("short timestamp"))
        .when(bad_number, F.lit("bad number"))
        .otherwise(F.lit("malformed line"))
    )


def parse_ticks(lines: DataFrame) -> DataFrame:
    """Non-header ``line_id, src_file, value`` lines with a ``valid`` flag and the tick columns."""
    body = lines.where(~is_header(F.col("value")))
    return body.select(
        "line_id",
        "src_file",
        "value",
        _valid().alias("valid"),
        _field(1).alias("symbol"),
        _field(2).alias("ts_text"),
        F.substring(_field(2), 1, 8).alias("day"),
        *[_number(i).alias(name) for i, name in zip(range(3, 8), NUMBER_COLUMNS)],
    )


def tick_lines_to_ticks(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into ``(ticks, rejects)``; headers go to neither."""
    ticks = parse_ticks(lines).where(F.col("valid")).select(*TICK_COLUMNS)
    body = lines.where(~is_header(F.col("value")))
    rejects = body.where(~F.coalesce(_valid(), F.lit(False))).select(
        "line_id", "src_file", "value", _reason().alias("reason")
    )
    return ticks, rejects
