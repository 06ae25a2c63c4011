"""Column expressions shared by the operators: number and date parsing, Java-style number
text, tokenising. All of them are built-in Spark expressions, so they stay inside whole-stage
code generation."""

from ledgerflow.functions.dates import MDY_PATTERN, mdy_date, mdy_parts_date, mdy_text
from ledgerflow.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    cast_is_java_text,
    decimal_or_null,
    finite,
    int32_or_null,
    java_double_text,
)
from ledgerflow.functions.text import split_fields, tokens, split_segments

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "MDY_PATTERN",
    "cast_is_java_text",
    "decimal_or_null",
    "finite",
    "int32_or_null",
    "java_double_text",
    "mdy_date",
    "mdy_parts_date",
    "mdy_text",
    "split_fields",
    "split_segments",
    "tokens",
]
