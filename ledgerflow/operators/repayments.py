"""What loans earn and how extra repayments shorten them, solved inside column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A balance below this is repaid at once.
SMALLEST_BALANCE = 0.01
#: Halvings of the range in which a yield is sought; more don't change a double.
HALVINGS = 60


def with_extra_repayments(loans: DataFrame, extra: float) -> DataFrame:
    """Each loan's plan next to what becomes of it when ``extra`` is repaid after every twelfth bill.

    Columns ``loan_id, borrower, planned_bills, planned_interest, bills, total_interest, last_due_date``; loans
    without an amount or without bills are left out. A bill repays the balance in equal parts over the periods
    left, so the bills of one year have a closed form and only the years are gone through in order.
    """
    rate = F.col("annual_rate_pct") / F.lit(1200)
    n = F.col("term_years") * F.lit(12)

    def year(state: Column, number: Column) -> Column:
        left = (n - number * 12).cast("double")
        open_ = state["balance"] > 0
        interest = state["balance"] * rate * (F.lit(12.0) - F.lit(66.0) / left)
        after = state["balance"] * (F.lit(1.0) - F.lit(12.0) / left) - F.lit(float(extra))
        return F.struct(
            F.when(open_ & (after >= SMALLEST_BALANCE), after).otherwise(F.lit(0.0)).alias("balance"),
            (state["interest"] + F.when(open_, interest).otherwise(F.lit(0.0))).alias("interest"),
            (state["bills"] + F.when(open_, 12).otherwise(0)).alias("bills"),
        )

    start = F.struct(F.col("amount").cast("double").alias("balance"), F.lit(0.0).alias("interest"), F.lit(0).alias("bills"))
    return (
        loans.where("amount > 0 AND term_years > 0")
        .withColumn("repaid", F.aggregate(F.sequence(F.lit(0), F.col("term_years") - 1), start, year))
        .select(
            "loan_id", "borrower", n.cast("int").alias("planned_bills"), (F.col("amount") * rate * (n + 1) / 2).alias("planned_interest"),
            F.col("repaid.bills").alias("bills"), F.col("repaid.interest").alias("total_interest"),
            F.add_months("start_date", F.col("repaid.bills")).alias("last_due_date"),
        )
    )


def cohort_yields(loans: DataFrame) -> DataFrame:
    """``start_month, loans, total_amount, yield_pct``: the yearly return of the loans started in each month.

    The yield is the rate at which all payments are worth the amount lent. For loans repaid in equal
    parts that makes it an average of their own rates, weighted by how much of the amount is paid for by
    interest; since the weights depend on the rate, it is found by halving the range. Loans of a month that share
    rate and term are added up first, so what is gathered per month is one entry for each such pair.
    """
    counted = loans.where("amount > 0 AND annual_rate_pct >= 0 AND term_years > 0")
    alike = counted.groupBy(F.trunc("start_date", "month").alias("start_month"), F.col("annual_rate_pct").alias("rate"), F.col("term_years").alias("term")).agg(
        F.count("*").alias("loans"), F.sum("amount").alias("amount")
    )
    cohorts = alike.groupBy("start_month").agg(
        F.sum("loans").alias("loans"), F.sum("amount").alias("total_amount"), F.min("rate").alias("least"), F.max("rate").alias("most"),
        F.collect_list(F.struct("rate", "amount", (F.col("term") * 12.0).alias("n"))).alias("parts"),
    )

    def surplus(pct: Column) -> Column:
        """Positive while the payments, discounted at ``pct``, are worth more than was lent."""
        monthly = pct / 1200

        def more(total: Column, part: Column) -> Column:
            repaid = -F.expm1(-part["n"] * F.log1p(monthly)) / (monthly * part["n"])
            return total + part["amount"] * (F.lit(1.0) - repaid) * (part["rate"] - pct)

        return F.aggregate("parts", F.lit(0.0), more)

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        above = surplus(middle) > 0
        return F.struct(F.when(above, middle).otherwise(bounds["low"]).alias("low"), F.when(above, bounds["high"]).otherwise(middle).alias("high"))

    bounds = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), F.struct(F.col("least").alias("low"), F.col("most").alias("high")), halve, lambda b: b["high"])
    found = F.when(F.col("least") == F.col("most"), F.col("least")).otherwise(bounds)
    return cohorts.select("start_month", "loans", "total_amount", found.alias("yield_pct"))
