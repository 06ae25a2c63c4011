"""Every query with reference SQL equals DuckDB's answer over the same tables (sf0.01)."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from ledgerflow.plans import cells, loans, logs, stocks, topics
from ledgerflow.plans import cells_sql, loans_sql, logs_sql, stocks_sql, topics_sql

CASES = {
    "loan_text_ingest": (loans.loan_text_ingest, loans_sql.LOAN_TEXT_INGEST_SQL),
    "loan_line_rejects": (loans.loan_line_rejects, loans_sql.LOAN_LINE_REJECTS_SQL),
    "loan_date_normalize": (loans.loan_date_normalize, loans_sql.LOAN_DATE_NORMALIZE_SQL),
    "amortization_schedule": (loans.amortization_schedule, loans_sql.AMORTIZATION_SCHEDULE_SQL),
    "loan_schedule_job": (loans.loan_schedule_job, loans_sql.LOAN_SCHEDULE_JOB_SQL),
    "bills_due_on": (loans.bills_due_on, loans_sql.BILLS_DUE_ON_SQL),
    "bill_due_search_job": (loans.bill_due_search_job, loans_sql.BILL_DUE_SEARCH_JOB_SQL),
    "bill_due_search_inferred_job": (loans.bill_due_search_inferred_job, loans_sql.BILL_DUE_SEARCH_INFERRED_JOB_SQL),
    "bill_month_search_job": (loans.bill_month_search_job, loans_sql.BILL_MONTH_SEARCH_SQL),
    "loan_running_balance": (loans.loan_running_balance, loans_sql.LOAN_RUNNING_BALANCE_SQL),
    "loan_unpack_bills": (loans.loan_unpack_bills, loans_sql.LOAN_UNPACK_BILLS_SQL),
    "bills_due_between": (loans.bills_due_between, loans_sql.BILLS_DUE_BETWEEN_SQL),
    "loan_interest_totals": (loans.loan_interest_totals, loans_sql.LOAN_INTEREST_TOTALS_SQL),
    "borrower_exposure": (loans.borrower_exposure, loans_sql.BORROWER_EXPOSURE_SQL),
    "portfolio_monthly_cashflow": (loans.portfolio_monthly_cashflow, loans_sql.PORTFOLIO_MONTHLY_CASHFLOW_SQL),
    "loan_balance_asof": (loans.loan_balance_asof, loans_sql.LOAN_BALANCE_ASOF_SQL),
    "borrower_bills_due_between": (loans.borrower_bills_due_between, loans_sql.BORROWER_BILLS_DUE_BETWEEN_SQL),
    "tick_csv_ingest": (stocks.tick_csv_ingest, stocks_sql.TICK_CSV_INGEST_SQL),
    "tick_line_rejects": (stocks.tick_line_rejects, stocks_sql.TICK_LINE_REJECTS_SQL),
    "stock_bar_job": (stocks.stock_bar_job, stocks_sql.STOCK_BAR_JOB_SQL),
    "stock_day_search_job": (stocks.stock_day_search_job, stocks_sql.STOCK_DAY_SEARCH_JOB_SQL),
    "stock_bars_for_symbol": (stocks.stock_bars_for_symbol, stocks_sql.STOCK_BARS_FOR_SYMBOL_SQL),
    "stock_bar_incremental_merge": (stocks.stock_bar_incremental_merge, stocks_sql.STOCK_BAR_JOB_SQL),
    "price_history_job": (stocks.price_history_job, stocks_sql.PRICE_HISTORY_SQL),
    "price_correlation_job": (stocks.price_correlation_job, stocks_sql.PRICE_CORRELATION_SQL),
    "tick_late_lines": (stocks.tick_late_lines, stocks_sql.TICK_LATE_LINES_SQL),
    "tick_header_lines": (stocks.tick_header_lines, stocks_sql.TICK_HEADER_LINES_SQL),
    "cell_totals_job": (cells.cell_totals_job, cells_sql.CELL_TOTALS_JOB_SQL),
    "cell_totals_row": (cells.cell_totals_row, cells_sql.CELL_TOTALS_ROW_SQL),
    "cell_table_scan": (cells.cell_table_scan, cells_sql.CELL_TABLE_SCAN_SQL),
    "cell_qualifier_filter": (cells.cell_qualifier_filter, cells_sql.CELL_QUALIFIER_FILTER_SQL),
    "cell_row_page": (cells.cell_row_page, cells_sql.CELL_ROW_PAGE_SQL),
    "rows_to_cells": (cells.rows_to_cells, cells_sql.ROWS_TO_CELLS_SQL),
    "cell_get_rows": (cells.cell_get_rows, cells_sql.CELL_GET_ROWS_SQL),
    "cell_table_extend": (cells.cell_table_extend, cells_sql.CELL_TABLE_EXTEND_SQL),
    "cell_mutation_apply_job": (cells.cell_mutation_apply_job, cells_sql.CELL_MUTATION_APPLY_JOB_SQL),
    "cell_history_job": (cells.cell_history_job, cells_sql.CELL_HISTORY_SQL),
    "cell_compaction_job": (cells.cell_compaction_job, cells_sql.CELL_COMPACTION_SQL),
    "cell_upsert": (cells.cell_upsert, cells_sql.CELL_UPSERT_SQL),
    "cell_delete_rows": (cells.cell_delete_rows, cells_sql.CELL_DELETE_ROWS_SQL),
    "cell_delete_columns": (cells.cell_delete_columns, cells_sql.CELL_DELETE_COLUMNS_SQL),
    "cell_mutation_quarantine": (cells.cell_mutation_quarantine, cells_sql.CELL_MUTATION_QUARANTINE_SQL),
    "error_log_stream_job": (logs.error_log_stream_job, logs_sql.ERROR_LOG_STREAM_JOB_SQL),
    "stream_line_source": (logs.stream_line_source, logs_sql.STREAM_LINE_SOURCE_SQL),
    "stream_batch_preview": (logs.stream_batch_preview, logs_sql.STREAM_BATCH_PREVIEW_SQL),
    "error_counts_by_host_minute": (logs.error_counts_by_host_minute, logs_sql.ERROR_COUNTS_BY_HOST_MINUTE_SQL),
    "error_incidents": (logs.error_incidents, logs_sql.ERROR_INCIDENTS_SQL),
    "host_silences": (logs.host_silences, logs_sql.HOST_SILENCES_SQL),
    "corpus_vocabulary": (topics.corpus_vocabulary, topics_sql.CORPUS_VOCABULARY_SQL),
    "infer_text_split": (topics.infer_text_split, topics_sql.INFER_TEXT_SPLIT_SQL),
}

# Columns whose wording is free (a reject reason); compared for presence only.
FREE_TEXT = {"reason"}


@pytest.fixture(scope="module")
def duck(tables_small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_small, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, round(v, 4)) if isinstance(v, float) else (1, repr(v)) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, tables_small, name):
    query, sql = CASES[name]
    df = query(spark, tables_small)
    keep = [i for i, c in enumerate(df.columns) if c not in FREE_TEXT]
    got = sorted((tuple(_plain(r[i]) for i in keep) for r in df.collect()), key=_sort_key)
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == df.columns
    want = sorted((tuple(_plain(r[i]) for i in keep) for r in cur.fetchall()), key=_sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


ODD_CASES = [
    "loan_text_ingest", "loan_line_rejects", "loan_date_normalize", "bills_due_on", "loan_balance_asof",
    "tick_csv_ingest", "tick_line_rejects", "tick_late_lines", "stock_bar_job", "stock_bar_incremental_merge",
    "cell_table_scan", "cell_row_page", "cell_mutation_apply_job", "cell_upsert", "cell_mutation_quarantine",
    "cell_history_job", "cell_compaction_job", "price_history_job", "price_correlation_job", "bill_month_search_job", "error_incidents",
    "cell_totals_job", "error_log_stream_job", "stream_batch_preview", "corpus_vocabulary", "infer_text_split",
]


@pytest.fixture(scope="module")
def duck_odd(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_root, "odd", "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_reference_sql_on_odd_rows(spark, duck_odd, data_root, name):
    query, sql = CASES[name]
    df = query(spark, os.path.join(data_root, "odd"))
    keep = [i for i, c in enumerate(df.columns) if c not in FREE_TEXT]
    got = sorted((tuple(_plain(r[i]) for i in keep) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_plain(r[i]) for i in keep) for r in duck_odd.execute(sql).fetchall()), key=_sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
