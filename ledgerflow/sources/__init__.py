"""Readers: text lines, typed loans and ticks with their rejects, JSON records, cell tables."""

from ledgerflow.sources.lines import read_line_table, read_text_lines
from ledgerflow.sources.loans import parse_loans, loan_lines_to_loans
from ledgerflow.sources.ticks import parse_ticks, is_header

__all__ = [
    "is_header",
    "loan_lines_to_loans",
    "parse_loans",
    "parse_ticks",
    "read_line_table",
    "read_text_lines",
]
