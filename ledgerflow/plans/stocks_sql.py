"""Reference SQL (DuckDB dialect) for the tick and bar queries, used by the tests."""


def _number(field: str) -> str:
    return (rf"(regexp_full_match({field}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
            rf"AND isfinite(TRY_CAST({field} AS DOUBLE)))")


# Parsed non-header tick lines with a reject reason, as in tick_csv_ingest.
TICKS_CTE = r"""
parts AS (
    SELECT line_id, src_file, value, string_split(value, ',') AS p
    FROM tick_lines WHERE NOT starts_with(value, 'STOCK_NAME')
),
fields AS (
    SELECT line_id, src_file, value, len(p) AS nf, p[1] AS symbol, p[2] AS ts_text,
           trim(p[3]) AS f3, trim(p[4]) AS f4, trim(p[5]) AS f5, trim(p[6]) AS f6, trim(p[7]) AS f7
    FROM parts
),
checked AS (
    SELECT *, CASE
        WHEN nf < 7 THEN 'too few fields'
        WHEN length(ts_text) < 8 THEN 'short timestamp'
        WHEN NOT (""" + " AND ".join(_number(f) for f in ["f3", "f4", "f5", "f6", "f7"]) + r""") THEN 'bad number'
    END AS reason
    FROM fields
),
ticks AS (
    SELECT line_id, src_file, symbol, ts_text, substr(ts_text, 1, 8) AS day,
           CAST(f3 AS DOUBLE) AS open_price, CAST(f4 AS DOUBLE) AS trade_price,
           CAST(f5 AS DOUBLE) AS price_change, CAST(f6 AS DOUBLE) AS volume, CAST(f7 AS DOUBLE) AS turnover
    FROM checked WHERE reason IS NULL
),
bars AS (
    SELECT symbol, day, min(open_price) AS open_price, max(trade_price) AS trade_price,
           0.0 AS price_change, sum(volume) AS volume, sum(turnover) AS turnover
    FROM ticks GROUP BY symbol, day
)"""

TICK_CSV_INGEST_SQL = "WITH " + TICKS_CTE + """
SELECT line_id, symbol, ts_text, day, open_price, trade_price, price_change, volume, turnover FROM ticks"""

TICK_LINE_REJECTS_SQL = "WITH " + TICKS_CTE + """
SELECT line_id, src_file, value, reason FROM checked WHERE reason IS NOT NULL"""

STOCK_BAR_JOB_SQL = "WITH " + TICKS_CTE + """
SELECT symbol, day, open_price, trade_price, price_change, volume, turnover FROM bars"""

STOCK_DAY_SEARCH_JOB_SQL = STOCK_BAR_JOB_SQL + " WHERE day = '20180206'"

STOCK_BARS_FOR_SYMBOL_SQL = STOCK_BAR_JOB_SQL + " WHERE symbol = 'K00001'"

TICK_LATE_LINES_SQL = "WITH " + TICKS_CTE + """
SELECT line_id, src_file, symbol, day, regexp_extract(src_file, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2) AS file_day
FROM ticks WHERE day <> regexp_extract(src_file, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2)"""

TICK_HEADER_LINES_SQL = "SELECT line_id, src_file, value FROM tick_lines WHERE starts_with(value, 'STOCK_NAME')"

PRICE_HISTORY_SQL = "WITH " + TICKS_CTE + """,
days AS (
    SELECT symbol, day,
           first(trade_price ORDER BY ts_text, line_id) AS open_price, max(trade_price) AS high_price,
           min(trade_price) AS low_price, last(trade_price ORDER BY ts_text, line_id) AS close_price,
           sum(volume) AS volume, sum(turnover) AS turnover
    FROM ticks GROUP BY symbol, day
)
SELECT symbol, day, open_price, high_price, low_price, close_price,
       close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY day) AS price_change, volume, turnover
FROM days"""

PRICE_CORRELATION_SQL = f"""
WITH history AS ({PRICE_HISTORY_SQL}),
changes AS (SELECT symbol, day, price_change FROM history WHERE price_change IS NOT NULL)
SELECT a.symbol AS first_symbol, b.symbol AS second_symbol, count(*) AS days,
       CASE WHEN max(a.price_change) - min(a.price_change) > 1e-9 AND max(b.price_change) - min(b.price_change) > 1e-9
            THEN corr(a.price_change, b.price_change) END AS correlation
FROM changes a JOIN changes b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 10"""
