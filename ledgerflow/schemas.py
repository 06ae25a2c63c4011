"""Record schemas and the JSON field names of the export formats.

Our column names are descriptive; the JSON files keep the field names that existing consumers
of the loan, bill and bar files expect.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAN_COLUMNS = ["loan_id", "borrower", "amount", "annual_rate_pct", "term_years", "start_date", "start_text"]

BILL_JSON_SCHEMA = T.StructType(
    [
        T.StructField("monthOnBill", T.StringType()),
        T.StructField("monthPrincipal", T.DoubleType()),
        T.StructField("monthCapital", T.DoubleType()),
        T.StructField("monthInterest", T.DoubleType()),
    ]
)

# Packed loan JSON lines: column -> JSON field.
PACKED_LOAN_JSON_FIELDS = {
    "borrower": "name",
    "amount": "invest",
    "annual_rate_pct": "yearRate",
    "term_years": "year",
    "start_text": "startMonth",
    "bills_text": "bills",
}

PACKED_LOAN_JSON_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("invest", T.DoubleType()),
        T.StructField("yearRate", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("startMonth", T.StringType()),
        T.StructField("bills", T.StringType()),
    ]
)

BAR_COLUMNS = ["symbol", "day", "open_price", "trade_price", "price_change", "volume", "turnover"]

# Daily bar JSON lines: column -> JSON field.
BAR_JSON_FIELDS = {
    "symbol": "stockName",
    "day": "timestamp",
    "open_price": "openPrice",
    "trade_price": "transactionPrice",
    "price_change": "riseAndFall",
    "volume": "volumn",
    "turnover": "transactionAmount",
}

BAR_JSON_SCHEMA = T.StructType(
    [
        T.StructField("stockName", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("openPrice", T.DoubleType()),
        T.StructField("transactionPrice", T.DoubleType()),
        T.StructField("riseAndFall", T.DoubleType()),
        T.StructField("volumn", T.DoubleType()),
        T.StructField("transactionAmount", T.DoubleType()),
    ]
)

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "tags", "cell_ts"]

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("recv_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def to_json_fields(df, fields: dict):
    """Rename columns to their JSON field names, in the order of ``fields``."""
    return df.select(*[df[c].alias(f) for c, f in fields.items()])


def from_json_fields(df, fields: dict):
    """Rename JSON fields back to column names, in the order of ``fields``."""
    return df.select(*[df[f].alias(c) for c, f in fields.items()])
