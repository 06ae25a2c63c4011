"""Export lines over the smallest tables equal Python-built text of the same bills."""

import os

from ledgerflow.plans import loans as plans
from tests.test_numbers_dates import java_text


def _mdy(d):
    return f"{d.month:02d}-{d.day:02d}-{d.year:04d}"


def test_pipe_and_statement_lines(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    bills = {(r["loan_id"], r["period"]): r for r in plans.amortization_schedule(spark, tables).collect()}
    pipes = {(r["loan_id"], r["period"]): r["line"] for r in plans.bill_pipe_lines(spark, tables).collect()}
    assert set(pipes) == set(bills)
    for key, b in bills.items():
        assert pipes[key] == "|".join([_mdy(b["due_date"]), java_text(b["principal"]), java_text(b["payment"]),
                                       java_text(b["interest"])])
    statements = plans.borrower_statement_job(spark, tables).collect()
    assert len(statements) == len(bills)
    for r in statements:
        b = bills[(r["loan_id"], r["period"])]
        assert r["line"] == (f"{b['borrower']}\t第 {_mdy(b['due_date'])} 月本息： {java_text(b['payment'])} , "
                             f"本金： {java_text(b['principal'])} , 利息：{java_text(b['interest'])}")


def test_packed_text_and_report(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    packed = plans.loan_packed_schedule_job(spark, tables).collect()
    report = {r["report"] for r in plans.borrower_report_job(spark, tables, "88000000").collect()}
    expected = set()
    for loan in packed:
        text = "".join("|".join([_mdy(b["due_date"]), java_text(b["principal"]), java_text(b["payment"]),
                                 java_text(b["interest"])]) + "!" for b in loan["bills"])
        if loan["borrower"] == "88000000":
            expected.add(f"Name : {loan['borrower']}, invest :{java_text(loan['amount'])}, "
                         f"yearRate :{java_text(loan['annual_rate_pct'])}, year :{loan['term_years']}, "
                         f"startMonth :{loan['start_text']}, bills :{text}")
    assert report == expected and report
    unpacked = plans.loan_unpack_bills(spark, tables)
    schedule = plans.amortization_schedule(spark, tables).drop("borrower")
    assert unpacked.exceptAll(schedule).count() == 0 and schedule.exceptAll(unpacked).count() == 0
