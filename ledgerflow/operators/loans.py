"""Equal-principal repayment schedules and the searches and summaries built on them.

For a loan of amount ``P`` at ``R`` percent a year over ``Y`` years, starting on ``S``, there are
``n = 12*Y`` monthly bills (none when ``n <= 0``). Bill ``i`` (1-based) has

* ``principal = P / n``
* ``interest = (P - (i - 1) * P / n) * (R / 1200)``, interest on the balance before the bill
* ``payment = principal + interest``
* ``due_date = S`` plus ``i`` calendar months, always counted from ``S`` and clamped to the end of
  short months (31 January gives 29 February, then 31 March).

Nothing is rounded and the last bill is not adjusted. Bills are computed from loan columns with
plain column arithmetic, so expanding a loan is a narrow ``explode``; the only shuffle moves the
loans over more tasks first (:func:`spread`), never the bills. Searches by due date solve for the
period instead of expanding every loan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import mdy_dates, mdy_text, mdy_texts
from ledgerflow.functions.numbers import java_double_text, java_double_texts
from ledgerflow.session import default_parallelism, task_count

BILL_COLUMNS = ["due_date", "principal", "payment", "interest"]


def _n() -> Column:
    """Number of bills of a loan: ``12 * term_years`` (zero or negative means none)."""
    return F.col("term_years").cast("bigint") * F.lit(12)


def _last_period() -> Column:
    """The number of bills as an int; a term beyond that range stops at its end."""
    return F.least(_n(), F.lit(2**31 - 1)).cast("int")


def principal_of() -> Column:
    """Constant principal part of every bill."""
    return F.col("amount") / _n()


def interest_of(i: Column) -> Column:
    """Interest of period ``i``: on the balance before the bill."""
    return (F.col("amount") - (i - F.lit(1)) * F.col("amount") / _n()) * (F.col("annual_rate_pct") / F.lit(1200))


def due_date_of(i: Column) -> Column:
    """Due date of period ``i``: the start date plus ``i`` months."""
    return F.add_months(F.col("start_date"), i)


def month_index(d: Column) -> Column:
    """Whole months from a loan's start month to the month of ``d``.

    The bill of period ``k`` falls in the start month plus ``k`` months, so only the period equal
    to this index can fall due in the month of ``d``.
    """
    return (F.year(d) - F.year("start_date")) * F.lit(12) + F.month(d) - F.month("start_date")


def _expand(loans: DataFrame, first: Column, last: Column, keep: list[str]) -> DataFrame:
    """One row per period in ``[first, last]`` of each loan (none when the range is empty)."""
    rng = F.when(first <= last, F.sequence(first, last))
    exploded = loans.select(*keep, "amount", "annual_rate_pct", "term_years", "start_date",
                            F.explode(rng).alias("period"))
    i = F.col("period")
    principal = principal_of()
    interest = interest_of(i)
    return exploded.select(
        *keep,
        i.cast("int").alias("period"),
        due_date_of(i).alias("due_date"),
        principal.alias("principal"),
        (principal + interest).alias("payment"),
        interest.alias("interest"),
    )


# Bytes of loans for each task that expands schedules: tens of thousands of loans, millions of bills.
LOAN_BYTES_PER_TASK = 1 << 20


def schedule_tasks(loans: DataFrame) -> int:
    """How many tasks should expand the schedules of ``loans``."""
    return task_count(loans, LOAN_BYTES_PER_TASK)


def spread(loans: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread loans over many tasks before they are expanded into bills.

    Spark sizes tasks by input bytes, but every loan line becomes up to hundreds of bills, so a
    few kilobytes of loans would otherwise produce millions of rows in one task. Loans are
    hashed on ``loan_id`` into ``partitions`` tasks (default: :func:`schedule_tasks`); 0 keeps
    the input partitioning. The shuffle moves only the loans, a small fraction of their bills.
    """
    if partitions == 0:
        return loans
    if partitions is None:
        partitions = schedule_tasks(loans)
    if "loan_id" in loans.columns:
        return loans.repartition(partitions, "loan_id")
    return loans.repartition(partitions)


def amortize(loans: DataFrame, keep: list[str] | tuple[str, ...] = ("loan_id", "borrower"),
             partitions: int | None = None) -> DataFrame:
    """Every bill of every loan: ``*keep, period, due_date, principal, payment, interest``.

    Loans are first spread over tasks (see :func:`spread`); each becomes ``12 * term_years``
    rows through a narrow ``explode`` with plain column arithmetic.
    """
    return _expand(spread(loans, partitions), F.lit(1), _last_period(), list(keep))


# Bills for each task that files them by year: enough for large files, few enough to be sorted in memory.
BILLS_PER_TASK = 2_000_000


def amortize_by_year(loans: DataFrame, keep: list[str] | tuple[str, ...] = ("loan_id", "borrower"),
                     partitions: int | None = None) -> DataFrame:
    """The rows of :func:`amortize`, dealt over tasks by the year in which the bills fall due.

    A loan first becomes one row per year, and only these rows move between tasks. A task then
    expands the bills of few years, at most about ``BILLS_PER_TASK`` of them unless ``partitions``
    says how many tasks there are; 0 keeps the input partitioning.
    """
    if partitions is None:
        bills = loans.agg(F.sum(F.greatest(_last_period(), F.lit(0)))).first()[0] or 0
        partitions = max(2 * default_parallelism(loans.sparkSession), bills // BILLS_PER_TASK + 1)
    # Months are counted from the start of year 0.
    start = (F.year("start_date") * F.lit(12) + F.month("start_date") - F.lit(1)).cast("bigint")
    first_year, last_year = (F.floor((start + i) / F.lit(12)) for i in (F.lit(1), _last_period()))
    years = loans.withColumn("_year", F.explode(F.when(_last_period() >= 1, F.sequence(first_year, last_year))))
    if partitions:
        years = years.repartitionByRange(partitions, "_year", "loan_id")
    before = F.col("_year") * F.lit(12) - start
    first, last = F.greatest(F.lit(1), before), F.least(_last_period(), before + F.lit(11))
    return _expand(years, first.cast("int"), last.cast("int"), list(keep))


def _as_date(value: _dt.date | str) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def bills_due_between(loans: DataFrame, start: _dt.date | str, end: _dt.date | str,
                      keep: list[str] | tuple[str, ...] = ("loan_id", "borrower"),
                      partitions: int = 0) -> DataFrame:
    """Bills with ``start <= due_date <= end``, both inclusive, computed only for those periods.

    Loans expand where they are read. For ranges of many years, ``partitions`` spreads them over
    that many tasks first (see :func:`spread`).
    """
    loans = spread(loans, partitions)
    lo, hi = F.lit(_as_date(start)), F.lit(_as_date(end))
    first = F.greatest(F.lit(1), month_index(lo))
    last = F.least(_last_period(), month_index(hi))
    bills = _expand(loans, first, last, list(keep))
    return bills.where((F.col("due_date") >= lo) & (F.col("due_date") <= hi))


def bills_due_on(loans: DataFrame, day: _dt.date | str,
                 keep: list[str] | tuple[str, ...] = ("loan_id", "borrower")) -> DataFrame:
    """Bills due on one date, straight from the loans: at most one period per loan qualifies."""
    d = F.lit(day).cast("date")
    k = month_index(d)
    hit = loans.where((k >= 1) & (k <= _n()) & (F.add_months("start_date", k) == d))
    i = month_index(d)
    principal = principal_of()
    interest = interest_of(i)
    return hit.select(
        *keep,
        i.cast("int").alias("period"),
        d.alias("due_date"),
        principal.alias("principal"),
        (principal + interest).alias("payment"),
        interest.alias("interest"),
    )


def running_balance(loans: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per bill: principal repaid before it and the opening balance it accrues interest on.

    ``repaid_before`` is ``(i - 1) * P / n``, the principal of the earlier periods, computed
    in the same expression as the bill's interest so that ``opening_balance * R / 1200`` equals
    ``interest`` exactly. Loans are told apart by ``loan_id``.
    """
    exploded = spread(loans, partitions).select("loan_id", "amount", "annual_rate_pct", "term_years",
                            F.explode(F.when(_n() >= 1, F.sequence(F.lit(1), _last_period()))).alias("period"))
    i = F.col("period")
    repaid = (i - F.lit(1)) * F.col("amount") / _n()
    opening = F.col("amount") - repaid
    return exploded.select(
        "loan_id",
        i.cast("int").alias("period"),
        repaid.alias("repaid_before"),
        opening.alias("opening_balance"),
        interest_of(i).alias("interest"),
    )


BILL = pa.struct([("period", pa.int32()), ("due_date", pa.date32()), ("principal", pa.float64()),
                  ("payment", pa.float64()), ("interest", pa.float64())])
BILLS = "array<struct<period:int,due_date:date,principal:double,payment:double,interest:double>>"
# Loans whose schedules are made, put into text or read from it in one go.
LOANS_AT_ONCE = 256


def _bill_lists(sizes: np.ndarray, columns: list[pa.Array]) -> pa.Array:
    """Bills given column by column as one list for each loan, which has so many of them."""
    ends = np.cumsum(np.append(0, sizes), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, fields=list(BILL)))


def _by_parts(convert: Callable[..., pa.Array], kind: pa.DataType, *columns: pa.Array) -> pa.Array:
    """``convert`` applied to a few loans at a time, which bounds what it holds besides its result."""
    parts = (convert(*(c.slice(i, LOANS_AT_ONCE) for c in columns)) for i in range(0, len(columns[0]), LOANS_AT_ONCE))
    return pa.concat_arrays([pa.array([], kind), *parts])


def _schedules(last: pa.Array, amount: pa.Array, rate: pa.Array, start: pa.Array) -> pa.Array:
    """The bills of each loan, in the same arithmetic as :func:`principal_of` and :func:`interest_of`."""
    sizes = np.maximum(last.fill_null(0).to_numpy(zero_copy_only=False), 0)
    period = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
    n, p, r = (np.repeat(x, sizes) for x in (sizes.astype(float), amount.to_numpy(zero_copy_only=False), rate.to_numpy(zero_copy_only=False)))
    day = start.to_numpy(zero_copy_only=False).astype("datetime64[D]")
    month = day.astype("datetime64[M]")
    due = np.repeat(month, sizes) + period
    length = (due + 1).astype("datetime64[D]") - due.astype("datetime64[D]")
    due = due.astype("datetime64[D]") + np.minimum(np.repeat(day - month.astype("datetime64[D]"), sizes), length - 1)
    with np.errstate(over="ignore", invalid="ignore"):
        principal, interest = p / n, (p - (period - 1) * p / n) * (r / 1200)
        payment = principal + interest
    dates = pa.array(due.astype(np.int64).astype(np.int32)).cast(pa.date32())
    return _bill_lists(sizes, [pa.array(period.astype(np.int32)), dates, *map(pa.array, (principal, payment, interest))])


def with_schedule(loans: DataFrame, partitions: int | None = None) -> DataFrame:
    """Adds ``bills``: the loan's bills in period order as an array of structs.

    A loan without bills gets an empty array, not null. No rows are added and nothing moves
    between tasks.
    """
    @F.arrow_udf(BILLS)
    def schedule(last: pa.Array, amount: pa.Array, rate: pa.Array, start: pa.Array) -> pa.Array:
        return _by_parts(_schedules, pa.list_(BILL), last, amount, rate, start)

    return spread(loans, partitions).withColumn("bills", schedule(_last_period(), "amount", "annual_rate_pct", "start_date"))


def pipe_text(bill: Column) -> Column:
    """``MM-dd-yyyy|principal|payment|interest`` for a bill struct or row."""
    return F.concat(
        mdy_text(bill["due_date"]), F.lit("|"),
        java_double_text(bill["principal"]), F.lit("|"),
        java_double_text(bill["payment"]), F.lit("|"),
        java_double_text(bill["interest"]),
    )


def _pack(loans: pa.Array) -> pa.Array:
    """The packed text of each loan's bills."""
    bills = loans.flatten()
    fields = [mdy_texts(bills.field("due_date")), *(java_double_texts(bills.field(name)) for name in ("principal", "payment", "interest"))]
    texts = pc.binary_join_element_wise(pc.binary_join_element_wise(*fields, "|"), "!", "")
    ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(loans), 0).to_numpy()), dtype=np.int32)
    packed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), texts), "")
    return pc.if_else(loans.is_valid(), packed, pa.scalar(None, pa.string()))


def _unpack(texts: pa.Array) -> pa.Array:
    """The bills of each packed text; a bill's period is its place in the text."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), "!")
    sizes = parts.value_lengths().to_numpy()
    owner, period = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
    filled = pc.not_equal(parts.flatten(), "")
    kept = filled.to_numpy(zero_copy_only=False)
    fields = pc.split_pattern(parts.flatten().filter(filled), "|")
    due, *amounts = (pc.list_element(fields, i) for i in range(4)) if len(fields) else [pa.array([], pa.string())] * 4
    columns = [pa.array(period[kept].astype(np.int32)), mdy_dates(due), *(amount.cast(pa.float64()) for amount in amounts)]
    return _bill_lists(np.bincount(owner[kept], minlength=len(sizes)), columns)


def packed_text(bills: Column) -> Column:
    """The packed schedule: every bill's pipe text followed by ``!``; empty without bills.

    Whole columns of bills are put into text at once, which takes a fraction of the time that
    Spark's array functions need for one bill after the other.
    """
    @F.arrow_udf("string")
    def pack(loans: pa.Array) -> pa.Array:
        return _by_parts(_pack, pa.string(), loans)

    return pack(bills)


def unpack_bills(packed: DataFrame, text_col: str = "bills",
                 keep: list[str] | tuple[str, ...] = ("loan_id",)) -> DataFrame:
    """Packed schedule text back to one row per bill, with ``period`` from its position.

    A bill's text is never empty, so the empty tail after the last ``!`` (and an empty text)
    gives no row.
    """
    @F.arrow_udf(BILLS)
    def unpack(texts: pa.Array) -> pa.Array:
        return _by_parts(_unpack, pa.list_(BILL), texts)

    return packed.select(*keep, F.inline(unpack(F.col(text_col))))


def _total_interest() -> Column:
    """Interest of a whole schedule: ``n`` bills on balances that fall evenly from ``P`` to ``P/n``."""
    whole = F.col("amount") * (F.col("annual_rate_pct") / F.lit(1200)) * (_last_period() + F.lit(1.0)) / F.lit(2)
    return F.when(_n() >= 1, whole).otherwise(F.lit(0.0))


def interest_totals(loans: DataFrame) -> DataFrame:
    """Per loan: number of bills and the sums of principal, interest and payment.

    The sums have closed forms, so no schedule is expanded. A loan without bills has zero sums.
    """
    principal = F.when(_n() >= 1, F.col("amount")).otherwise(F.lit(0.0))
    return loans.select(
        "loan_id",
        "borrower",
        F.greatest(_last_period(), F.lit(0)).alias("bills"),
        principal.alias("total_principal"),
        _total_interest().alias("total_interest"),
        (principal + _total_interest()).alias("total_payment"),
    )


def borrower_exposure(loans: DataFrame) -> DataFrame:
    """Per borrower text (exact): loans, amount lent, schedule interest, first and last start."""
    return loans.groupBy("borrower").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("amount").alias("total_amount"),
        F.sum(_total_interest()).alias("total_interest"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )


def monthly_cashflow(loans: DataFrame, partitions: int | None = None) -> DataFrame:
    """Bills of the whole book per calendar month: count and sums of principal, interest, payment.

    Bills are linear in the amount, so loans with the same start month, rate and term are added
    up first and expand as one loan.
    """
    alike = loans.groupBy(F.trunc("start_date", "month").alias("start_date"), "annual_rate_pct", "term_years").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("loans"))
    bills = amortize(alike, keep=("loans",), partitions=partitions)
    return bills.groupBy(F.col("due_date").alias("due_month")).agg(
        F.sum("loans").alias("bills"),
        F.sum("principal").alias("total_principal"),
        F.sum("interest").alias("total_interest"),
        F.sum("payment").alias("total_payment"),
    )


def balance_asof(loans: DataFrame, day: _dt.date | str) -> DataFrame:
    """Per loan with bills: bills due by ``day``, principal still owed and the next due date.

    Solved per loan from the month index of ``day``; no bills are generated.
    """
    d = F.lit(day).cast("date")
    k = month_index(d)
    raw = k - F.lit(1) + F.when(F.add_months("start_date", k) <= d, F.lit(1)).otherwise(F.lit(0))
    paid = F.least(F.greatest(raw, F.lit(0)), _n())
    with_paid = loans.where(_n() >= 1).withColumn("paid_bills", paid.cast("int"))
    return with_paid.select(
        "loan_id",
        "borrower",
        "paid_bills",
        ((_n() - F.col("paid_bills")) * F.col("amount") / _n()).alias("outstanding_principal"),
        F.when(F.col("paid_bills") < _n(), F.add_months("start_date", F.col("paid_bills") + F.lit(1)))
        .alias("next_due_date"),
    )
