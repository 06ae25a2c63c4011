import datetime as dt
import pathlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.dates import mdy_dates, mdy_texts
from ledgerflow.functions.numbers import java_double_text, java_double_texts
from ledgerflow.operators import loans as ops
from ledgerflow.plans import loans as plans
from ledgerflow.sources.loans import loan_lines_to_loans, parse_loans
from tests.conftest import lines_df

D = dt.date
# Loan lines made up for the tests.
SAMPLE = ["ana 90000 6 15 3-31-2011", "ben 240000 4.8 25 11-5-2003", "cleo 36000 2.4 5 7-14-1998"]


def loans_of(spark, values):
    return loan_lines_to_loans(lines_df(spark, values))


def bills_by_key(df):
    return {(r["loan_id"], r["period"]): r for r in df.collect()}


def test_expected_bills(spark):
    loans, rejects = loans_of(spark, SAMPLE)
    assert rejects.count() == 0
    bills = bills_by_key(ops.amortize(loans))
    expected = [
        (0, 1, D(2011, 4, 30), 500, 950, 450),
        (0, 2, D(2011, 5, 31), 500, 947.5, 447.5),
        (0, 180, D(2026, 3, 31), 500, 502.5, 2.5),
        (1, 1, D(2003, 12, 5), 800, 1760, 960),
        (1, 300, D(2028, 11, 5), 800, 803.2, 3.2),
        (2, 1, D(1998, 8, 14), 600, 672, 72),
        (2, 60, D(2003, 7, 14), 600, 601.2, 1.2),
    ]
    for loan, period, due, principal, payment, interest in expected:
        row = bills[(loan, period)]
        assert row["due_date"] == due
        assert row["principal"] == pytest.approx(principal, abs=1e-6)
        assert row["payment"] == pytest.approx(payment, abs=1e-6)
        assert row["interest"] == pytest.approx(interest, abs=1e-6)
    assert len(bills) == 180 + 300 + 60


def test_schedule_laws(spark):
    loans, _ = loans_of(spark, SAMPLE + ["d 1200 12 1 1-31-2016", "e 1200 0 1 2-28-2015"])
    totals = {r["loan_id"]: r for r in ops.interest_totals(loans).collect()}
    for r in loans.collect():
        n = 12 * r["term_years"]
        t = totals[r["loan_id"]]
        assert t["bills"] == n
        assert t["total_principal"] == pytest.approx(r["amount"], abs=1e-6)
        rate = r["annual_rate_pct"] / 1200
        assert t["total_interest"] == pytest.approx(r["amount"] * rate * (n + 1) / 2, abs=1e-6)
        assert t["total_payment"] == pytest.approx(t["total_principal"] + t["total_interest"], abs=1e-6)
    assert totals[0]["total_interest"] == pytest.approx(40725, abs=1e-6)
    assert totals[1]["total_interest"] == pytest.approx(144480, abs=1e-6)
    assert totals[2]["total_interest"] == pytest.approx(2196, abs=1e-6)


def test_edge_lines(spark):
    values = [
        "d 1200 12 1 1-31-2016",
        "e 1200 0 1 2-28-2015",
        "f 1200 12 0 1-1-2016",
        "g 1200 12 1 2-30-2015",
        "h 1200 12 1 1-1-2016 extra",
        "i 1200 12 1.5 1-1-2016",
        "j 1200",
        "k 1200 12 1 soon",
        "",
        "007 1200 12 1 1-1-2016",
        "007 1200 12 1 1-1-2016",
        "o'neil 1200 12 1 1-1-2016",
        "p  1200 12 1 1-1-2016",
        "q\t1200 12 1 1-1-2016",
    ]
    loans, rejects = loans_of(spark, values)
    assert sorted(r["line_id"] for r in rejects.collect()) == [5, 6, 7, 8, 12, 13]
    assert loans.count() + rejects.count() == len(values)
    by_id = {r["loan_id"]: r for r in loans.collect()}
    assert by_id[3]["start_date"] == D(2015, 3, 2)
    assert by_id[4]["start_text"] == "1-1-2016"
    bills = bills_by_key(ops.amortize(loans))
    assert [bills[(0, i)]["due_date"] for i in (1, 2, 3)] == [D(2016, 2, 29), D(2016, 3, 31), D(2016, 4, 30)]
    assert bills[(1, 1)]["due_date"] == D(2015, 3, 28) and bills[(1, 1)]["interest"] == 0.0
    assert not any(k[0] == 2 for k in bills)
    packed = {r["loan_id"]: r for r in ops.with_schedule(loans).collect()}
    assert packed[2]["bills"] == []
    assert sum(1 for k in bills if k[0] in (9, 10)) == 24
    assert loans.where(F.col("borrower") == "7").count() == 0
    assert loans.where(F.col("borrower") == "o'neil").count() == 1


def test_export_formats(spark, out):
    loans, _ = loans_of(spark, ["d 1200 12 1 1-31-2016"])
    lines = plans.statement_lines(loans).orderBy("period").collect()
    assert lines[0]["line"] == "d\t第 02-29-2016 月本息： 112.0 , 本金： 100.0 , 利息：12.0"
    packed = ops.with_schedule(loans).select(ops.packed_text(F.col("bills")).alias("t")).first()["t"]
    assert packed.startswith("02-29-2016|100.0|112.0|12.0!03-31-2016|100.0|111.0|11.0!")
    assert packed.endswith("01-31-2017|100.0|101.0|1.0!") and packed.count("!") == 12
    plans.run_packed_schedule_job(lines_df(spark, ["d 1200 12 1 1-31-2016", "bad"]), f"{out}/p", f"{out}/r")
    report = plans.run_borrower_report(spark, f"{out}/p", "d", f"{out}/rep").first()["report"]
    assert report == f"Name : d, invest :1200.0, yearRate :12.0, year :1, startMonth :1-31-2016, bills :{packed}"
    raw = spark.read.text(f"{out}/p").first()["value"]
    assert '"name":"d"' in raw and '"bills":"02-29-2016|100.0|112.0|12.0!' in raw
    assert spark.read.json(f"{out}/r").count() == 1


def test_pack_unpack_round_trip(spark):
    loans, _ = loans_of(spark, SAMPLE + ["f 1200 12 0 1-1-2016", "d 1200 12 1 1-31-2016"])
    packed = ops.with_schedule(loans).select("loan_id", ops.packed_text(F.col("bills")).alias("t"))
    unpacked = ops.unpack_bills(packed, "t")
    expected = ops.amortize(loans).drop("borrower")
    assert unpacked.exceptAll(expected).count() == 0 and expected.exceptAll(unpacked).count() == 0


def test_due_searches_match_full_expansion(spark):
    loans, _ = loans_of(spark, SAMPLE + ["d 1200 12 1 1-31-2016", "m 1200 12 2 1-31-2015", "z 100 1 -1 1-1-2016"])
    full = ops.amortize(loans)
    for day in ["2015-10-20", "2016-02-29", "2016-04-30", "2015-02-28", "1999-01-01"]:
        got = ops.bills_due_on(loans, day)
        want = full.where(F.col("due_date") == F.lit(day).cast("date"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    ranges = [("2014-12-01", "2015-12-31"), ("2016-01-01", "2016-03-31"), ("2016-04-01", "2050-01-01")]
    pieces = None
    for lo, hi in ranges:
        part = ops.bills_due_between(loans, lo, hi)
        pieces = part if pieces is None else pieces.unionByName(part)
    whole = full.where(F.col("due_date") >= "2014-12-01")
    assert pieces.exceptAll(whole).count() == 0 and whole.exceptAll(pieces).count() == 0
    assert ops.bills_due_between(loans, "2016-03-31", "2016-01-01").count() == 0


def test_balance_asof_brute_force(spark):
    loans, _ = loans_of(spark, SAMPLE + ["d 1200 12 1 1-31-2016", "f 1200 12 0 1-1-2016"])
    full = ops.amortize(loans)
    for day in ["2016-02-29", "2016-03-30", "2020-06-30", "1980-01-01", "2060-01-01"]:
        got = {r["loan_id"]: r for r in ops.balance_asof(loans, day).collect()}
        d = dt.date.fromisoformat(day)
        by_loan = {}
        for b in full.collect():
            by_loan.setdefault(b["loan_id"], []).append(b)
        assert set(got) == set(by_loan)
        amounts = {r["loan_id"]: r["amount"] for r in loans.collect()}
        for loan, bills in by_loan.items():
            paid = sum(1 for b in bills if b["due_date"] <= d)
            later = [b["due_date"] for b in bills if b["due_date"] > d]
            assert got[loan]["paid_bills"] == paid
            assert got[loan]["outstanding_principal"] == pytest.approx((len(bills) - paid) * amounts[loan] / len(bills))
            assert got[loan]["next_due_date"] == (min(later) if later else None)


def test_running_balance(spark):
    loans, _ = loans_of(spark, ["d 1200 12 1 1-31-2016", "d 1200 12 1 1-31-2016"])
    rows = sorted(ops.running_balance(loans).collect(), key=lambda r: (r["loan_id"], r["period"]))
    assert len(rows) == 24
    for r in rows:
        assert r["repaid_before"] == pytest.approx(100.0 * (r["period"] - 1))
        assert r["interest"] == pytest.approx(r["opening_balance"] * 12 / 1200)
    assert rows[11]["opening_balance"] == pytest.approx(100.0)


def test_schedule_job_refuses_rerun(spark, out):
    lines = lines_df(spark, SAMPLE + ["bad line"])
    plans.run_loan_schedule_job(lines, f"{out}/bills", f"{out}/rejects")
    written = spark.read.text(f"{out}/bills").first()["value"]
    assert written.startswith('{"monthCapital":') and '"monthOnBill":"' in written
    assert plans.read_written_bills(spark, f"{out}/bills").count() == 540
    with pytest.raises(Exception):
        plans.run_loan_schedule_job(lines, f"{out}/bills", f"{out}/rejects2")
    assert plans.read_written_bills(spark, f"{out}/bills").count() == 540
    found = plans.run_bill_due_search(spark, f"{out}/bills", "05-31-2011", f"{out}/found")
    assert found.count() == 1
    assert spark.read.text(f"{out}/found").collect()[0]["value"] == "[05-31-2011,500.0,947.5,447.5]"
    inferred = plans.run_bill_due_search(spark, f"{out}/bills", "05-31-2011", f"{out}/found2", infer_schema=True)
    assert dict(inferred.dtypes)["monthPrincipal"] == "double"


def test_cash_flow_and_exposure_by_hand(spark):
    # Two loans of the same kind, one that starts a month later, and one without bills.
    loans, _ = loans_of(spark, ["a 1200 12 1 1-31-2016", "b 2400 12 1 1-5-2016", "a 1200 24 1 2-1-2016", "a 50 12 0 1-1-2010"])
    flow = {r["due_month"]: tuple(r)[1:] for r in ops.monthly_cashflow(loans).collect()}
    assert len(flow) == 13
    assert flow[D(2016, 2, 1)] == pytest.approx((2, 300, 36, 336))
    assert flow[D(2016, 3, 1)] == pytest.approx((3, 400, 57, 457))
    assert flow[D(2017, 2, 1)] == pytest.approx((1, 100, 2, 102))
    exposure = {r["borrower"]: tuple(r)[1:] for r in ops.borrower_exposure(loans).collect()}
    assert exposure["a"][:3] == pytest.approx((3, 2450, 234)) and exposure["a"][3:] == (D(2010, 1, 1), D(2016, 2, 1))
    assert exposure["b"][:3] == pytest.approx((1, 2400, 156))


def test_statement_files_sorted(spark, out):
    lines = lines_df(spark, ["b 1200 12 1 1-1-2016", "a 1200 12 1 1-1-2016", "B 1200 12 1 1-1-2016",
                             "a 2400 12 1 1-1-2016"])
    folder, rows = plans.run_borrower_statements(lines, f"{out}/st", f"{out}/rej", started_ms=1234)
    assert folder.endswith("/1234")
    # Files hold the order in their names, which readers don't follow.
    lines_of = spark.read.text(folder).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
    written = [r["value"] for r in sorted(lines_of.collect(), key=lambda r: (r["file"], r["at"]))]
    keys = [w.split("\t")[0] for w in written]
    assert keys == sorted(keys, key=lambda k: k.encode())
    assert len(written) == 48


def test_text_files_end_to_end(spark, out):
    from ledgerflow.sources.lines import read_text_lines
    import os
    os.makedirs(f"{out}/in", exist_ok=True)
    with open(f"{out}/in/a.txt", "w", encoding="utf-8") as fh:
        fh.write(f"{SAMPLE[0]}\n\n{SAMPLE[1]}\n")
    with open(f"{out}/in/b.txt", "w", encoding="utf-8") as fh:
        fh.write(f"{SAMPLE[2]}\nnot a loan\n")
    lines = read_text_lines(spark, f"{out}/in")
    assert lines.select("line_id").distinct().count() == 5
    loans, rejects = loan_lines_to_loans(lines)
    assert loans.count() == 3 and rejects.count() == 2
    assert ops.amortize(loans).count() == 540


def test_loans_by_borrower(spark, tables_small):
    found = plans.loans_by_borrower(spark, tables_small, "88000000")
    direct = plans.loan_text_ingest(spark, tables_small).where(F.col("borrower") == "88000000")
    assert found.count() == direct.count() > 0
    assert all(len(r["bills"]) == max(12 * r["term_years"], 0) for r in found.collect())
    assert plans.loans_by_borrower(spark, tables_small, "8800000").count() == 0


def test_closed_form_matches_repeated_addition(spark):
    loans, _ = loans_of(spark, SAMPLE[:1])
    rows = sorted(ops.amortize(loans).collect(), key=lambda r: r["period"])
    repaid = 0.0
    for r in rows:
        assert r["interest"] == pytest.approx((90000 - repaid) * 6 / 1200, abs=1e-6)
        repaid += 90000 / 180


def test_searches_bind_parameters(spark, out):
    lines = lines_df(spark, ["o'neil 1200 12 1 1-31-2016", "x'OR'1'='1 1200 12 1 1-31-2016", "d 1200 12 1 1-31-2016"])
    plans.run_loan_schedule_job(lines, f"{out}/bills", f"{out}/rej")
    padded = plans.run_bill_due_search(spark, f"{out}/bills", "02-29-2016", f"{out}/f1").count()
    unpadded = plans.run_bill_due_search(spark, f"{out}/bills", "2-29-2016", f"{out}/f2").count()
    assert padded == unpadded == 3
    plans.run_packed_schedule_job(lines, f"{out}/packed", f"{out}/rej2")
    assert plans.run_borrower_report(spark, f"{out}/packed", "o'neil", f"{out}/r1").count() == 1
    assert plans.run_borrower_report(spark, f"{out}/packed", "x'OR'1'='1", f"{out}/r2").count() == 1
    assert plans.run_borrower_report(spark, f"{out}/packed", "'OR'1'='1", f"{out}/r3").count() == 0


def test_compressed_bill_archive_reads_back(spark, out):
    plans.run_loan_schedule_job(lines_df(spark, SAMPLE), f"{out}/bills", f"{out}/rej", compression="gzip")
    assert plans.read_written_bills(spark, f"{out}/bills").count() == 540
    assert plans.run_bill_due_search(spark, f"{out}/bills", "05-31-2011", f"{out}/found").count() == 1


def test_text_lines_name_their_file(spark, out):
    import os
    from ledgerflow.sources.lines import read_text_lines
    os.makedirs(f"{out}/t", exist_ok=True)
    for name in ["x.txt", "y.txt"]:
        with open(f"{out}/t/{name}", "w", encoding="utf-8") as fh:
            fh.write("a 1 1 1 1-1-2000\n")
    files = sorted(r["src_file"].rsplit("/", 1)[-1] for r in read_text_lines(spark, f"{out}/t").collect())
    assert files == ["x.txt", "y.txt"]


def test_bad_dates_and_huge_terms(spark):
    parsed = {r["borrower"]: r for r in parse_loans(lines_df(spark, ["a 1200 12 1 soon", "b 1200 12 1 1-31-2016"])).collect()}
    assert parsed["b"]["valid"] and parsed["b"]["start_date"] == D(2016, 1, 31)
    assert all(r["start_date"] is None for r in parsed.values() if not r["valid"])
    loans, _ = loans_of(spark, ["a 1200 12 200000000 1-31-2016", "b 1200 12 1 1-31-2016"])
    assert ops.bills_due_on(loans, "2016-02-29").count() == 2
    assert ops.balance_asof(loans, "2016-03-01").count() == 2


def test_inferred_search_without_any_loan(spark, out):
    plans.run_loan_schedule_job(lines_df(spark, ["no loan"]), f"{out}/bills", f"{out}/rejects")
    assert plans.run_bill_due_search(spark, f"{out}/bills", "05-31-2011", f"{out}/found", infer_schema=True).count() == 0


@pytest.mark.parametrize("job, folder", [
    (plans.bill_month_search_job, "bills"),
    (plans.bill_due_search_inferred_job, "bills"),
    (plans.bill_due_search_job, "bills"),
    (plans.loan_packed_schedule_job, "loans"),
    (plans.borrower_report_job, "loans"),
    (plans.borrower_report_job, "report"),
    (plans.borrower_statement_job, "statements"),
    (plans.loan_schedule_job, "bills"),
])
def test_large_outputs_are_compressed(spark, out, job, folder):
    lines_df(spark, SAMPLE).write.parquet(f"{out}/tables/loan_lines.parquet")
    job(spark, f"{out}/tables", output=f"{out}/job")
    files = list(pathlib.Path(f"{out}/job/{folder}").rglob("part-*"))
    assert files and all(f.suffix == ".gz" for f in files)


def test_packed_text_is_the_pipe_text_of_every_bill(spark):
    loans, _ = loans_of(spark, SAMPLE + ["a 1e308 5000 1 1-31-2016", "b 3e9 1e-9 3 12-31-9999", "c -5 0 1 2-29-2016", "d 7 7 0 1-1-2000", "e 1e-5 3 2 1-1-0001"])
    bills = ops.amortize(loans, keep=("loan_id",))
    lines = bills.select("loan_id", "period", ops.pipe_text(F.struct(*ops.BILL_COLUMNS)).alias("line")).orderBy("period").collect()
    packed = ops.with_schedule(loans).select("loan_id", ops.packed_text(F.col("bills")).alias("t"))
    for r in packed.collect():
        assert r["t"] == "".join(f"{x['line']}!" for x in lines if x["loan_id"] == r["loan_id"])
    unpacked = ops.unpack_bills(packed, "t")
    assert unpacked.exceptAll(bills).count() == 0 == bills.exceptAll(unpacked).count()


def test_number_and_date_texts_of_whole_columns(spark):
    numbers = [0.0, -0.0, 1.0, 1e7, 9999999.0, -1.5e-4, 1e-3, 1e22, float("inf"), None]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select(java_double_text(F.col("x")).alias("t")).collect()
    assert java_double_texts(pa.array(numbers, pa.float64())).to_pylist() == [r["t"] for r in rows]
    days = pa.array([D(2016, 2, 29), D(1, 1, 1), D(2016, 2, 29)])
    assert mdy_texts(days).to_pylist() == ["02-29-2016", "01-01-0001", "02-29-2016"]
    assert mdy_dates(mdy_texts(days)) == days


def test_bills_dealt_by_year_are_those_of_the_schedule(spark):
    # Made-up loans: year ends, short months, repeated lines and terms without bills.
    loans, _ = loans_of(spark, SAMPLE + ["a 1200 12 1 12-31-2015", "a 1200 12 1 12-31-2015", "b 1200 12 1 1-31-2016", "c 5 1 0 1-1-2016", "d 5 1 -3 1-1-2016", "e 7 1 2 11-30-1"])
    expected = ops.amortize(loans)
    for partitions in (None, 0, 3):
        bills = ops.amortize_by_year(loans, partitions=partitions)
        assert bills.exceptAll(expected).count() == 0 == expected.exceptAll(bills).count()
    assert ops.amortize_by_year(loans.where("false")).count() == 0


def test_archive_tasks_share_the_years(spark, out):
    # If every task held bills of all 25 years, there would be about 200 files.
    lines = lines_df(spark, [f"b{i} {1000 + i} 5 25 12-15-1999" for i in range(60)])
    plans.run_loan_schedule_job(lines, f"{out}/bills", f"{out}/rejects", partitions=8)
    assert len(list(pathlib.Path(f"{out}/bills").rglob("part-*"))) <= 25 + 7
    assert plans.read_written_bills(spark, f"{out}/bills").count() == 60 * 300
