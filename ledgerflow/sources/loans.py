"""Loan text lines to typed loans.

A loan line holds five fields separated by single spaces::

    borrower amount annual_rate_pct term_years M-d-yyyy

Fields after the fifth are ignored. The amount and rate must be finite decimal literals, the
term an integer within 32 bits and the date ``M-d-yyyy`` (see :mod:`ledgerflow.functions.dates`).
Every other line is rejected with a reason instead of failing the job, so a bad line never
stops a run and never disappears silently: loans and rejects together hold every line once.

Validity is one regular expression over the whole line plus two overflow checks, and fields are
cut with ``split_part``; both are cheap enough that Spark may repeat them when it pushes the
validity filter down to the scan. The detailed reason is computed for rejected lines only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import MDY_BODY, mdy_date, mdy_parts_date
from ledgerflow.functions.numbers import DECIMAL_BODY, INTEGER_BODY, decimal_or_null, finite, int32_or_null
from ledgerflow.schemas import LOAN_COLUMNS

# A whole valid line: borrower (no space, may be empty), amount, rate, term, date, then
# optionally more fields.
LOAN_LINE_PATTERN = (
    r"(?s)^[^ ]* " + DECIMAL_BODY + " " + DECIMAL_BODY + " " + INTEGER_BODY + " " + MDY_BODY + r"( .*)?\z"
)


def _field(i: int) -> Column:
    return F.split_part(F.col("value"), F.lit(" "), F.lit(i))


def _valid() -> Column:
    term = _field(4).try_cast("decimal(38,0)")
    return (
        F.col("value").rlike(LOAN_LINE_PATTERN)
        & finite(_field(2).try_cast("double"))
        & finite(_field(3).try_cast("double"))
        & term.between(-(2**31), 2**31 - 1)
    )


def _reason() -> Column:
    fields = F.split(F.col("value"), " ", -1)
    return (
        F.when(F.size(fields) < 5, F.lit("too few fields"))
        .when(decimal_or_null(F.get(fields, 1)).isNull(), F.lit("bad amount"))
        .when(decimal_or_null(F.get(fields, 2)).isNull(), F.lit("bad rate"))
        .when(int32_or_null(F.get(fields, 3)).isNull(), F.lit("bad term"))
        .when(mdy_date(F.get(fields, 4)).isNull(), F.lit("bad date"))
        .otherwise(F.lit("malformed line"))
    )


def parse_loans(lines: DataFrame) -> DataFrame:
    """``line_id, src_file, value`` lines with a ``valid`` flag and the loan columns.

    Lines that aren't valid have no ``start_date``.
    """
    return lines.select(
        "line_id",
        "src_file",
        "value",
        _valid().alias("valid"),
        F.col("line_id").alias("loan_id"),
        _field(1).alias("borrower"),
        _field(2).try_cast("double").alias("amount"),
        _field(3).try_cast("double").alias("annual_rate_pct"),
        _field(4).try_cast("int").alias("term_years"),
        F.when(_valid(), mdy_parts_date(_field(5))).alias("start_date"),
        _field(5).alias("start_text"),
    )


def loan_lines_to_loans(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into ``(loans, rejects)``.

    loans: ``loan_id, borrower, amount, annual_rate_pct, term_years, start_date, start_text``.
    rejects: ``line_id, src_file, value, reason``.
    """
    parsed = parse_loans(lines)
    loans = parsed.where(F.col("valid")).select(*LOAN_COLUMNS)
    rejects = lines.where(~F.coalesce(_valid(), F.lit(False))).select(
        "line_id", "src_file", "value", _reason().alias("reason")
    )
    return loans, rejects
