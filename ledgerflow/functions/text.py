"""Splitting text into fields, tokens and segments."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates tokens: space, tab, line breaks, vertical tab and form feed.
WHITESPACE_RUN = r"\s+"


def split_fields(text: Column, separator: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty and trailing fields."""
    return F.split(text, re.escape(separator), -1)


def tokens(text: Column) -> Column:
    """Tokens of a text: split at runs of whitespace, empty tokens dropped, case kept.

    Null text gives an empty array.
    """
    parts = F.split(F.coalesce(text, F.lit("")), WHITESPACE_RUN, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def split_segments(text: Column, separator: str = "@#@") -> Column:
    """Split at every separator occurrence, keeping empty segments (also a trailing one)."""
    return split_fields(text, separator)
