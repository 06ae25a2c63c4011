"""Reference SQL (DuckDB dialect) for the loan queries, used by the tests as an independent
statement of each result over the same tables. Computed from the definitions, not from the
Spark code: loans are parsed with regular expressions and schedules expanded with
``generate_series``.
"""

# Valid loans of loan_lines, as in loan_text_ingest.
LOANS_CTE = r"""
parts AS (
    SELECT line_id, src_file, value, string_split(value, ' ') AS p FROM loan_lines
),
fields AS (
    SELECT line_id, src_file, value, len(p) AS nf,
           p[1] AS f_borrower, p[2] AS f_amount, p[3] AS f_rate, p[4] AS f_term, p[5] AS f_date
    FROM parts
),
checked AS (
    SELECT *,
        CASE
            WHEN nf < 5 THEN 'too few fields'
            WHEN NOT regexp_full_match(f_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 OR NOT isfinite(TRY_CAST(f_amount AS DOUBLE)) THEN 'bad amount'
            WHEN NOT regexp_full_match(f_rate, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 OR NOT isfinite(TRY_CAST(f_rate AS DOUBLE)) THEN 'bad rate'
            WHEN NOT regexp_full_match(f_term, '[+-]?[0-9]+')
                 OR TRY_CAST(f_term AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad term'
            WHEN NOT regexp_full_match(f_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN 'bad date'
        END AS reason
    FROM fields
),
loans AS (
    SELECT line_id AS loan_id,
           f_borrower AS borrower,
           CAST(f_amount AS DOUBLE) AS amount,
           CAST(f_rate AS DOUBLE) AS annual_rate_pct,
           CAST(f_term AS INTEGER) AS term_years,
           CAST(make_date(CAST(split_part(f_date, '-', 3) AS INTEGER), 1, 1)
                + to_months(CAST(split_part(f_date, '-', 1) AS INTEGER) - 1)
                + to_days(CAST(split_part(f_date, '-', 2) AS INTEGER) - 1) AS DATE) AS start_date,
           f_date AS start_text
    FROM checked WHERE reason IS NULL
)"""

# Every bill of every loan, as in amortization_schedule.
BILLS_CTE = LOANS_CTE + r""",
bills AS (
    SELECT loan_id, borrower, amount, annual_rate_pct, term_years, start_date,
           CAST(i AS INTEGER) AS period,
           CAST(start_date + to_months(CAST(i AS INTEGER)) AS DATE) AS due_date,
           amount / (term_years * 12) AS principal,
           amount / (term_years * 12)
             + (amount - (i - 1) * amount / (term_years * 12)) * (annual_rate_pct / 1200) AS payment,
           (amount - (i - 1) * amount / (term_years * 12)) * (annual_rate_pct / 1200) AS interest
    FROM loans, LATERAL (SELECT unnest(generate_series(1, term_years * 12)) AS i)
    WHERE term_years * 12 >= 1
)"""

LOAN_TEXT_INGEST_SQL = "WITH " + LOANS_CTE + """
SELECT loan_id, borrower, amount, annual_rate_pct, term_years, start_date, start_text FROM loans"""

LOAN_LINE_REJECTS_SQL = "WITH " + LOANS_CTE + """
SELECT line_id, src_file, value, reason FROM checked WHERE reason IS NOT NULL"""

LOAN_DATE_NORMALIZE_SQL = r"""
WITH parts AS (SELECT line_id, string_split(value, ' ') AS p FROM loan_lines),
d AS (SELECT line_id, p[5] AS date_text FROM parts WHERE len(p) >= 5)
SELECT line_id, date_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN
            CAST(make_date(CAST(split_part(date_text, '-', 3) AS INTEGER), 1, 1)
                 + to_months(CAST(split_part(date_text, '-', 1) AS INTEGER) - 1)
                 + to_days(CAST(split_part(date_text, '-', 2) AS INTEGER) - 1) AS DATE)
       END AS start_date,
       regexp_full_match(date_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AS valid
FROM d"""

AMORTIZATION_SCHEDULE_SQL = "WITH " + BILLS_CTE + """
SELECT loan_id, borrower, period, due_date, principal, payment, interest FROM bills"""

LOAN_SCHEDULE_JOB_SQL = "WITH " + BILLS_CTE + """
SELECT due_date, principal, payment, interest FROM bills"""

BILLS_DUE_ON_SQL = "WITH " + BILLS_CTE + """
SELECT loan_id, borrower, period, due_date, principal, payment, interest FROM bills
WHERE due_date = DATE '2015-10-20'"""

BILL_DUE_SEARCH_JOB_SQL = "WITH " + BILLS_CTE + """
SELECT due_date, principal, payment, interest FROM bills WHERE due_date = DATE '2015-10-20'"""

BILL_DUE_SEARCH_INFERRED_JOB_SQL = "WITH " + BILLS_CTE + """
SELECT payment AS monthCapital, interest AS monthInterest, strftime(due_date, '%m-%d-%Y') AS monthOnBill,
       principal AS monthPrincipal
FROM bills WHERE due_date = DATE '2015-10-20'"""

BILLS_DUE_BETWEEN_SQL = "WITH " + BILLS_CTE + """
SELECT loan_id, borrower, period, due_date, principal, payment, interest FROM bills
WHERE due_date BETWEEN DATE '2016-01-01' AND DATE '2016-03-31'"""

BORROWER_BILLS_DUE_BETWEEN_SQL = "WITH " + BILLS_CTE + """
SELECT loan_id, borrower, period, due_date, principal, payment, interest FROM bills
WHERE borrower = '88000000' AND due_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"""

LOAN_RUNNING_BALANCE_SQL = "WITH " + BILLS_CTE + """
SELECT loan_id, period,
       coalesce(sum(principal) OVER (PARTITION BY loan_id ORDER BY period
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS repaid_before,
       amount - coalesce(sum(principal) OVER (PARTITION BY loan_id ORDER BY period
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS opening_balance,
       interest
FROM bills"""

LOAN_UNPACK_BILLS_SQL = "WITH " + BILLS_CTE + """
SELECT loan_id, period, due_date, principal, payment, interest FROM bills"""

LOAN_INTEREST_TOTALS_SQL = "WITH " + BILLS_CTE + """
SELECT l.loan_id, l.borrower, CAST(greatest(l.term_years * 12, 0) AS INTEGER) AS bills,
       coalesce(sum(b.principal), 0.0) AS total_principal,
       coalesce(sum(b.interest), 0.0) AS total_interest,
       coalesce(sum(b.payment), 0.0) AS total_payment
FROM loans l LEFT JOIN bills b ON b.loan_id = l.loan_id
GROUP BY l.loan_id, l.borrower, l.term_years"""

BORROWER_EXPOSURE_SQL = "WITH " + BILLS_CTE + """,
per_loan AS (
    SELECT l.loan_id, l.borrower, l.amount, l.start_date, coalesce(sum(b.interest), 0.0) AS interest
    FROM loans l LEFT JOIN bills b ON b.loan_id = l.loan_id
    GROUP BY l.loan_id, l.borrower, l.amount, l.start_date
)
SELECT borrower, count(*) AS loans, sum(amount) AS total_amount, sum(interest) AS total_interest,
       min(start_date) AS first_start, max(start_date) AS last_start
FROM per_loan GROUP BY borrower"""

PORTFOLIO_MONTHLY_CASHFLOW_SQL = "WITH " + BILLS_CTE + """
SELECT CAST(date_trunc('month', due_date) AS DATE) AS due_month, count(*) AS bills,
       sum(principal) AS total_principal, sum(interest) AS total_interest, sum(payment) AS total_payment
FROM bills GROUP BY 1"""

LOAN_BALANCE_ASOF_SQL = "WITH " + BILLS_CTE + """
SELECT loan_id, borrower,
       CAST(count(*) FILTER (WHERE due_date <= DATE '2020-06-30') AS INTEGER) AS paid_bills,
       (any_value(term_years) * 12 - count(*) FILTER (WHERE due_date <= DATE '2020-06-30'))
           * any_value(amount) / (any_value(term_years) * 12) AS outstanding_principal,
       min(due_date) FILTER (WHERE due_date > DATE '2020-06-30') AS next_due_date
FROM bills GROUP BY loan_id, borrower"""

BILL_MONTH_SEARCH_SQL = "WITH " + BILLS_CTE + """
SELECT due_date, principal, payment, interest FROM bills
WHERE due_date BETWEEN DATE '2016-02-01' AND DATE '2016-02-29'"""
