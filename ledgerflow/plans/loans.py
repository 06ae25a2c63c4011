"""Loan jobs and queries: ingest, schedules, due-date searches, summaries and exports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import mdy_date, mdy_text
from ledgerflow.operators import formats
from ledgerflow.operators import loans as ops
from ledgerflow.operators import repayments
from ledgerflow.schemas import BILL_JSON_SCHEMA, PACKED_LOAN_JSON_FIELDS, to_json_fields
from ledgerflow.session import run_folder
from ledgerflow.sinks.writers import run_subfolder, write_json_records, write_text_lines
from ledgerflow.sources.lines import read_line_table
from ledgerflow.sources.loans import loan_lines_to_loans
from ledgerflow.sources.records import read_bills_json, read_bills_json_inferred, read_packed_loans_json, read_variant_records
from ledgerflow.plans.tables import table_path


def loan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``loan_lines`` table."""
    return read_line_table(spark, table_path(tables_dir, "loan_lines"))


def _loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_lines_to_loans(loan_lines(spark, tables_dir))[0]


# ---------------------------------------------------------------- ingest

def loan_text_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid loan line as a typed loan keyed by its line id."""
    return _loans(spark, tables_dir)


def loan_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan line that is not a valid loan, unchanged, with a reason."""
    return loan_lines_to_loans(loan_lines(spark, tables_dir))[1]


def loan_date_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifth field of every line with at least five fields, as a date or flagged invalid."""
    lines = loan_lines(spark, tables_dir).where(F.col("value").rlike(r"^([^ ]* ){4}"))
    text = F.split_part(F.col("value"), F.lit(" "), F.lit(5))
    return lines.select(
        "line_id",
        text.alias("date_text"),
        mdy_date(text).alias("start_date"),
    ).withColumn("valid", F.col("start_date").isNotNull())


# ---------------------------------------------------------------- schedules

def amortization_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bill of every valid loan, keyed by loan and period."""
    return ops.amortize(_loans(spark, tables_dir))


def bills_due_on(spark: SparkSession, tables_dir: str, day: str | _dt.date = "2015-10-20") -> DataFrame:
    """Bills falling due on one date, found without expanding the schedules."""
    return ops.bills_due_on(_loans(spark, tables_dir), day)


def bills_due_between(spark: SparkSession, tables_dir: str, start: str | _dt.date = "2016-01-01",
                      end: str | _dt.date = "2016-03-31") -> DataFrame:
    """Bills due within ``[start, end]``; only the periods in range are generated."""
    return ops.bills_due_between(_loans(spark, tables_dir), start, end)


def borrower_bills_due_between(spark: SparkSession, tables_dir: str, borrower: str = "88000000",
                               start: str | _dt.date = "2020-01-01",
                               end: str | _dt.date = "2020-12-31") -> DataFrame:
    """One borrower's bills due within ``[start, end]``.

    The borrower is the text before the first space, so lines not starting with ``borrower + ' '``
    are skipped at the Parquet scan before parsing; the exact comparison follows.
    """
    lines = loan_lines(spark, tables_dir).where(F.col("value").startswith(borrower + " "))
    loans = loan_lines_to_loans(lines)[0].where(F.col("borrower") == F.lit(borrower))
    return ops.bills_due_between(loans, start, end)


def loan_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bill: principal repaid before it and the opening balance."""
    return ops.running_balance(_loans(spark, tables_dir))


def loan_interest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan: bill count and schedule totals of principal, interest and payment."""
    return ops.interest_totals(_loans(spark, tables_dir))


def borrower_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borrower: loans, amount lent, schedule interest, first and last start dates."""
    return ops.borrower_exposure(_loans(spark, tables_dir))


def portfolio_monthly_cashflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repayments of the whole book per calendar month."""
    return ops.monthly_cashflow(_loans(spark, tables_dir))


def loan_balance_asof(spark: SparkSession, tables_dir: str, day: str | _dt.date = "2020-06-30") -> DataFrame:
    """Per loan: bills due by ``day``, principal still owed, next due date."""
    return ops.balance_asof(_loans(spark, tables_dir), day)


def bill_pipe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bill as ``MM-dd-yyyy|principal|payment|interest``."""
    bills = ops.amortize(_loans(spark, tables_dir), keep=("loan_id",))
    return bills.select("loan_id", "period", ops.pipe_text(F.struct(*ops.BILL_COLUMNS)).alias("line"))


def loan_unpack_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed schedule text of every loan turned back into bill rows."""
    packed = ops.with_schedule(_loans(spark, tables_dir)).select(
        "loan_id", ops.packed_text(F.col("bills")).alias("bills_text")
    )
    return ops.unpack_bills(packed, "bills_text")


def early_repayments(spark: SparkSession, tables_dir: str, extra: float = 20000) -> DataFrame:
    """Every loan's plan, and what it becomes when ``extra`` is repaid each year."""
    return repayments.with_extra_repayments(_loans(spark, tables_dir), extra)


def cohort_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly return of the loans started in each calendar month."""
    return repayments.cohort_yields(_loans(spark, tables_dir))


# ---------------------------------------------------------------- file jobs

def bills_json_lines(bills: DataFrame, *more: Column) -> DataFrame:
    """Bills in their JSON field names: due date as ``MM-dd-yyyy`` text, sorted keys; then ``more``."""
    return bills.select(
        F.col("payment").alias("monthCapital"),
        F.col("interest").alias("monthInterest"),
        mdy_text(F.col("due_date")).alias("monthOnBill"),
        F.col("principal").alias("monthPrincipal"),
        *more,
    )


# Folder level of the bill archive: bills are filed by the year they fall due, so a search for
# one date reads only that year's files. The JSON objects themselves keep their four fields.
DUE_YEAR = "due_year"


def run_loan_schedule_job(lines: DataFrame, bills_out: str, rejects_out: str,
                          compression: str | None = "gzip", partitions: int | None = None) -> None:
    """Loan lines to bill JSON lines under ``bills_out/due_year=<y>/``; rejects to ``rejects_out``.

    Tasks share the bills by due year, so each writes few files and sorts no more bills than
    fit in memory. Both folders must not exist: a rerun onto them fails and leaves them unchanged.
    Bills take over a hundred times the space of their loans, so the files are compressed;
    readers decompress them. ``compression=None`` writes plain text.
    """
    loans, rejects = loan_lines_to_loans(lines)
    bills = ops.amortize_by_year(loans, keep=(), partitions=partitions)
    records = bills_json_lines(bills, F.year("due_date").alias(DUE_YEAR))
    writer = records.write.mode("errorifexists").partitionBy(DUE_YEAR)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(bills_out)
    write_json_records(rejects, rejects_out, mode="errorifexists")


def _typed_bills(records: DataFrame) -> DataFrame:
    """Archived bill records as ``due_date, principal, payment, interest``."""
    return records.select(
        F.to_date("monthOnBill", "MM-dd-yyyy").alias("due_date"),
        F.col("monthPrincipal").alias("principal"),
        F.col("monthCapital").alias("payment"),
        F.col("monthInterest").alias("interest"),
    )


def read_written_bills(spark: SparkSession, bills_dir: str) -> DataFrame:
    """Bill JSON lines (the whole archive) parsed back to ``due_date, principal, payment, interest``."""
    return _typed_bills(read_bills_json(spark, bills_dir))


def read_mixed_bills(spark: SparkSession, path: str) -> DataFrame:
    """All bills of a folder into which jobs wrote different JSON records: ``due_date, principal, payment, interest``.

    A record with ``monthOnBill`` is a bill, whose amounts may be numbers or text. One with ``bills`` is a loan with
    its packed schedule. Other fields don't matter, and neither does the file.
    """
    def field(name: str, kind: str) -> Column:
        return F.try_variant_get("record", f"$.{name}", kind).alias(name)

    kinds = {f.name: f.dataType.simpleString() for f in BILL_JSON_SCHEMA} | {"bills": "string"}
    records = read_variant_records(spark, path).select(*(field(name, kind) for name, kind in kinds.items()))

    def bill(due: Column, principal: Column, payment: Column, interest: Column) -> Column:
        amounts = principal.cast("double").alias("principal"), payment.cast("double").alias("payment"), interest.cast("double").alias("interest")
        return F.struct(F.to_date(due, "MM-dd-yyyy").alias("due_date"), *amounts)

    own = F.array(bill(*(F.col(f.name) for f in BILL_JSON_SCHEMA)))
    packed = F.filter(F.split("bills", "!"), lambda text: text != "")
    packed = F.transform(packed, lambda text: bill(*(F.split_part(text, F.lit("|"), F.lit(i)) for i in range(1, 5))))
    return records.select(F.inline(F.when(F.col("monthOnBill").isNotNull(), own).otherwise(packed)))


def find_month_bills(spark: SparkSession, bills_dir: str, month: str) -> DataFrame:
    """Archived bills due in one calendar month, given as ``yyyy-MM``; only that year's folder is read."""
    first = _dt.datetime.strptime(month, "%Y-%m").date()
    records = read_bills_json(spark, bills_dir, with_folders=True)
    if DUE_YEAR in records.columns:
        records = records.where(F.col(DUE_YEAR) == first.year)
    return _typed_bills(records).where(F.trunc("due_date", "month") == F.lit(first))


def bill_month_search_job(spark: SparkSession, tables_dir: str, month: str = "2016-02",
                          output: str | None = None) -> DataFrame:
    """Writes the bill archive, then finds in it the bills due in one month."""
    output = output or run_folder(spark, "bill_month_search_job")
    run_loan_schedule_job(loan_lines(spark, tables_dir), f"{output}/bills", f"{output}/rejects")
    return find_month_bills(spark, f"{output}/bills", month)


def loan_schedule_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Runs the loan file job into a new folder and returns the written bills read back."""
    output = output or run_folder(spark, "loan_schedule_job")
    run_loan_schedule_job(loan_lines(spark, tables_dir), f"{output}/bills", f"{output}/rejects")
    return read_written_bills(spark, f"{output}/bills")


def _bills_on(spark: SparkSession, bills: DataFrame, day_text: str) -> DataFrame:
    """Bills whose ``monthOnBill`` is the same date as ``day_text`` (padding ignored).

    The date is passed to the SQL text as a bound parameter, never spliced into it. When the
    archive is filed by due year, the year folder is chosen first (partition pruning).
    """
    day = _mdy_param(spark, day_text)
    if DUE_YEAR in bills.columns:
        return spark.sql(
            f"SELECT * FROM {{bills}} WHERE {DUE_YEAR} = :year AND to_date(monthOnBill, 'MM-dd-yyyy') = :day",
            args={"day": day, "year": None if day is None else day.year},
            bills=bills,
        )
    return spark.sql(
        "SELECT * FROM {bills} WHERE to_date(monthOnBill, 'MM-dd-yyyy') = :day",
        args={"day": day},
        bills=bills,
    )


def _mdy_param(spark: SparkSession, day_text: str) -> _dt.date | None:
    """A month-day-year parameter as a date (None when it is not a date)."""
    row = spark.range(1).select(mdy_date(F.lit(day_text)).alias("d")).first()
    return row["d"]


def run_bill_due_search(spark: SparkSession, bills_dir: str, day_text: str, out: str,
                        infer_schema: bool = False) -> DataFrame:
    """Bills of the JSON folder due on ``day_text``, written as ``[date,principal,payment,interest]``.

    Returns the selected bills with their JSON field names. With ``infer_schema`` the schema
    comes from the data, from every line.
    """
    bills = (read_bills_json_inferred(spark, bills_dir) if infer_schema
             else read_bills_json(spark, bills_dir, with_folders=True))
    selected = _bills_on(spark, bills, day_text)
    line = formats.bracket_line(
        F.col("monthOnBill"),
        formats.java_double_text(F.col("monthPrincipal")),
        formats.java_double_text(F.col("monthCapital")),
        formats.java_double_text(F.col("monthInterest")),
    )
    write_text_lines(selected.select(line.alias("value")), out, mode="errorifexists")
    return selected


def read_bracketed_bills(spark: SparkSession, path: str) -> DataFrame:
    """Bracketed bill lines parsed back to ``due_date, principal, payment, interest``."""
    fields = formats.parse_bracket_line(F.col("value"))
    return spark.read.text(path).select(
        F.to_date(F.get(fields, 0), "MM-dd-yyyy").alias("due_date"),
        F.get(fields, 1).cast("double").alias("principal"),
        F.get(fields, 2).cast("double").alias("payment"),
        F.get(fields, 3).cast("double").alias("interest"),
    )


def bill_due_search_job(spark: SparkSession, tables_dir: str, day_text: str = "10-20-2015",
                        output: str | None = None) -> DataFrame:
    """Writes the bill folder, searches it for one date, returns the written lines parsed."""
    output = output or run_folder(spark, "bill_due_search_job")
    run_loan_schedule_job(loan_lines(spark, tables_dir), f"{output}/bills", f"{output}/rejects")
    run_bill_due_search(spark, f"{output}/bills", day_text, f"{output}/found")
    return read_bracketed_bills(spark, f"{output}/found")


def bill_due_search_inferred_job(spark: SparkSession, tables_dir: str, day_text: str = "10-20-2015",
                                 output: str | None = None) -> DataFrame:
    """The bill search over a schema inferred from the JSON lines; JSON field names kept."""
    output = output or run_folder(spark, "bill_due_search_inferred_job")
    run_loan_schedule_job(loan_lines(spark, tables_dir), f"{output}/bills", f"{output}/rejects")
    found = run_bill_due_search(spark, f"{output}/bills", day_text, f"{output}/found", infer_schema=True)
    return found.select("monthCapital", "monthInterest", "monthOnBill", "monthPrincipal")


def packed_loans(loans: DataFrame) -> DataFrame:
    """Loans with their schedule attached: ``bills`` as an array of bill structs."""
    return ops.with_schedule(loans).select(
        "loan_id", "borrower", "amount", "annual_rate_pct", "term_years", "start_text", "bills"
    )


def loans_by_borrower(spark: SparkSession, tables_dir: str, borrower: str = "88000000") -> DataFrame:
    """All loans of one borrower (exact name) with their whole schedules attached.

    Lines not starting with ``borrower + ' '`` are skipped at the Parquet scan.
    """
    lines = loan_lines(spark, tables_dir).where(F.col("value").startswith(borrower + " "))
    loans = loan_lines_to_loans(lines)[0].where(F.col("borrower") == F.lit(borrower))
    return packed_loans(loans)


def run_packed_schedule_job(lines: DataFrame, loans_out: str, rejects_out: str,
                            compression: str | None = "gzip") -> DataFrame:
    """One JSON object per valid loan with its packed bills text; rejects quarantined.

    Fails if either folder exists. The JSON files are compressed, since packed bills take much
    space; ``compression=None`` writes plain text. Returns the packed loans (bills as structs).
    """
    loans, rejects = loan_lines_to_loans(lines)
    packed = packed_loans(loans)
    records = to_json_fields(packed.withColumn("bills_text", ops.packed_text(F.col("bills"))),
                             PACKED_LOAN_JSON_FIELDS)
    write_json_records(records, loans_out, mode="errorifexists", compression=compression)
    write_json_records(rejects, rejects_out, mode="errorifexists")
    return packed


def loan_packed_schedule_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Runs the packed-schedule job into a new folder; returns the packed loans."""
    output = output or run_folder(spark, "loan_packed_schedule_job")
    return run_packed_schedule_job(loan_lines(spark, tables_dir), f"{output}/loans", f"{output}/rejects")


def run_borrower_report(spark: SparkSession, packed_dir: str, borrower: str, out: str,
                        compression: str | None = "gzip") -> DataFrame:
    """Report lines of one borrower's loans from the packed-loan folder, written as text.

    The name is a bound parameter, so quotes in it are data. Every line carries a whole packed
    schedule, so the files are compressed; ``compression=None`` writes plain text.
    """
    packed = read_packed_loans_json(spark, packed_dir)
    matched = spark.sql("SELECT * FROM {loans} WHERE name = :name", args={"name": borrower}, loans=packed)
    report = matched.select(
        formats.loan_report_line(F.col("name"), F.col("invest"), F.col("yearRate"), F.col("year"),
                                 F.col("startMonth"), F.col("bills")).alias("report")
    )
    write_text_lines(report, out, mode="errorifexists", compression=compression)
    return report


def borrower_report_job(spark: SparkSession, tables_dir: str, borrower: str = "88000000",
                        output: str | None = None) -> DataFrame:
    """Writes the packed-loan folder, then the report lines of one borrower; returns them."""
    output = output or run_folder(spark, "borrower_report_job")
    run_packed_schedule_job(loan_lines(spark, tables_dir), f"{output}/loans", f"{output}/rejects")
    run_borrower_report(spark, f"{output}/loans", borrower, f"{output}/report")
    return spark.read.text(f"{output}/report").select(F.col("value").alias("report"))


def statement_lines(loans: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per bill: ``borrower, loan_id, period, line`` with the tab-keyed statement line."""
    bills = ops.amortize(loans, keep=("loan_id", "borrower"), partitions=partitions)
    line = formats.statement_line(F.col("borrower"), F.col("due_date"), F.col("principal"),
                                  F.col("payment"), F.col("interest"))
    return bills.select("borrower", "loan_id", "period", line.alias("line"))


def run_borrower_statements(lines: DataFrame, base_out: str, rejects_out: str,
                            started_ms: int | None = None, compression: str | None = "gzip") -> tuple[str, DataFrame]:
    """Statement lines sorted by borrower (bytes), loan and period, into ``base_out/<millis>``.

    Only the loans are sorted, over ranges of borrower and loan id, so one borrower with many
    loans is spread over several tasks. Each task then expands its loans in place, which leaves
    the bills, and the files by name, in key order. Rows that repeat a loan id follow each other,
    one schedule after the other. The files are compressed; ``compression=None`` writes plain text.
    Returns the run folder and the statement rows.
    """
    loans, rejects = loan_lines_to_loans(lines)
    keys = ("borrower", "loan_id")
    rows = statement_lines(loans.repartitionByRange(ops.schedule_tasks(loans), *keys).sortWithinPartitions(*keys), partitions=0)
    folder = run_subfolder(base_out, started_ms)
    write_text_lines(rows.select("line"), folder, mode="errorifexists", compression=compression)
    write_json_records(rejects, rejects_out, mode="errorifexists")
    return folder, rows


def borrower_statement_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Runs the statement job into a new epoch-millisecond folder; returns the statement rows."""
    output = output or run_folder(spark, "borrower_statement_job")
    _, rows = run_borrower_statements(loan_lines(spark, tables_dir), f"{output}/statements", f"{output}/rejects")
    return rows
