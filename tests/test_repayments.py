"""Extra repayments and cohort yields against plain loops, on made-up loans."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerflow.operators import loans as ops
from ledgerflow.operators.repayments import cohort_yields, with_extra_repayments

SCHEMA = "loan_id long, borrower string, amount double, annual_rate_pct double, term_years int, start_date date"


@pytest.fixture(scope="module")
def loans():
    rng = random.Random(6)
    rows = [
        (i, f"b{i % 7}", rng.choice([400000.0, 150.0, 99999.99, 1e6]), rng.choice([6.5, 0.0, 4.9, 12.0]), rng.choice([1, 2, 10, 30]),
         dt.date(2015, rng.randint(1, 9), rng.randint(1, 28)))
        for i in range(200)
    ]
    same = [(300 + i, "x", 1000.0 * (i + 1), 5.3, 3 + i, dt.date(2016, 1, 31)) for i in range(4)]
    free = [(400, "x", 7.0, 0.0, 3, dt.date(2016, 2, 1))]
    ignored = [(500, "x", 0.0, 5.0, 3, dt.date(2020, 2, 1)), (501, "x", 5.0, 5.0, 0, dt.date(2020, 2, 1)), (502, "x", 5.0, 5.0, -1, dt.date(2020, 2, 1))]
    return rows + same + free + ignored


@pytest.mark.parametrize("extra", [0, 20000, 12.5, 1e9])
def test_extra_repayments_equal_a_loop_over_bills(spark, loans, extra):
    df = spark.createDataFrame(loans, SCHEMA)
    due = {(r.loan_id, r.period): r.due_date for r in ops.amortize(df).collect()}
    planned = {r.loan_id: r.total_interest for r in ops.interest_totals(df).collect()}
    found = {r.loan_id: r for r in with_extra_repayments(df, extra).collect()}
    assert set(found) == {r[0] for r in loans if r[2] > 0 and r[4] > 0}
    for loan_id, _, balance, rate, term, _ in loans:
        if loan_id not in found:
            continue
        n, bills, interest = 12 * term, 0, 0.0
        while balance > 1e-9 and bills < n:
            bills += 1
            interest += balance * rate / 1200
            balance -= balance / (n - bills + 1)
            if bills % 12 == 0 and bills < n:
                balance = balance - extra if balance - extra >= 0.01 else 0.0
        r = found[loan_id]
        assert (r.planned_bills, r.bills, r.last_due_date) == (n, bills, due[loan_id, bills])
        assert r.total_interest == pytest.approx(interest, rel=1e-9) and r.planned_interest == pytest.approx(planned[loan_id], rel=1e-9)
        assert extra or (r.bills == n and r.total_interest == pytest.approx(r.planned_interest, rel=1e-9))


def test_payments_are_worth_the_amount_at_the_yield(spark, loans):
    df = spark.createDataFrame(loans, SCHEMA)
    payments = defaultdict(list)
    for r in ops.amortize(df.where("amount > 0 and term_years > 0"), keep=("loan_id",)).collect():
        payments[r.loan_id].append((r.period, r.payment))
    found = cohort_yields(df).collect()
    assert sum(r.loans for r in found) == 205
    for r in found:
        cohort = [loan for loan in loans if loan[0] in payments and loan[5].replace(day=1) == r.start_month]
        rates = [loan[3] for loan in cohort]
        assert min(rates) <= r.yield_pct <= max(rates) and (len(set(rates)) > 1 or r.yield_pct == rates[0])
        worth = sum(paid / (1 + r.yield_pct / 1200) ** period for loan in cohort for period, paid in payments[loan[0]])
        assert r.total_amount == pytest.approx(sum(loan[2] for loan in cohort)) and worth == pytest.approx(r.total_amount, rel=1e-9)
    twice = {r.start_month: r for r in cohort_yields(df.unionByName(df)).collect()}
    assert all(twice[r.start_month].loans == 2 * r.loans and twice[r.start_month].yield_pct == pytest.approx(r.yield_pct) for r in found)
