"""Strict number parsing and Java-compatible number text.

Input files hold numbers as text. A field counts as a number only when the whole field is a
finite decimal literal, so ``n/a``, ``NaN``, ``Infinity`` and hexadecimal are rejected rather than
silently cast. Export formats print doubles the way the JVM's ``Double.toString`` specifies:
the shortest decimal that reads back to the same double, at least one digit after the point,
and scientific form (``1.0E7``, ``1.0E-4``) at 1e7 and above or below 1e-3.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional point (or a point and digits),
# optional exponent. DECIMAL_BODY is for use inside larger patterns.
DECIMAL_BODY = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = r"^" + DECIMAL_BODY + r"\z"

# An optionally signed integer literal.
INTEGER_BODY = r"[+-]?[0-9]+"
INTEGER_PATTERN = r"^" + INTEGER_BODY + r"\z"

_INFINITY = float("inf")

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def decimal_or_null(text: Column) -> Column:
    """The double value of ``text`` when it is a finite decimal literal, else null."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INFINITY), value)


def finite(value: Column) -> Column:
    """True when a parsed double is finite (a decimal literal can still overflow to infinity)."""
    return F.abs(value) < F.lit(_INFINITY)


def int32_or_null(text: Column) -> Column:
    """The int value of ``text`` when it is an integer literal within 32 bits, else null."""
    wide = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("decimal(38,0)"))
    return F.when(wide.between(_INT_MIN, _INT_MAX), wide.cast("int"))


def _scientific_text(digits: Column, exponent: Column, negative: Column) -> Column:
    """Java's scientific form from significant digits (trailing zeros dropped) and exponent."""
    trimmed = F.regexp_replace(digits, "0+$", "")
    trimmed = F.when(trimmed == F.lit(""), F.lit("0")).otherwise(trimmed)
    fraction = F.substring(trimmed, 2, 32)
    fraction = F.when(fraction == F.lit(""), F.lit("0")).otherwise(fraction)
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.substring(trimmed, 1, 1), F.lit("."), fraction, F.lit("E"), exponent.cast("string"))


def _shortest_large_integer(x: Column) -> Column:
    """Shortest round-trip text for 1e16 <= |x| < 8e18, where every double is an exact integer.

    Rounds the exact integer half-up to 1, 2, ... 17 significant digits and keeps the first
    that reads back to ``x``.
    """
    whole = F.abs(x).cast("bigint")
    length = F.length(whole.cast("string"))

    def rounded(p: Column) -> Column:
        q = F.pow(F.lit(10.0), length - p).cast("bigint")
        n = whole + F.floor(q / F.lit(2)).cast("bigint")
        return n - n % q

    tries = F.transform(F.sequence(F.lit(1), F.lit(17)), rounded)
    best = F.try_element_at(F.filter(tries, lambda c: c.cast("double") == F.abs(x)), F.lit(1))
    text = best.cast("string")
    return _scientific_text(text, F.length(text) - F.lit(1), x < F.lit(0.0))


def _shortest_scientific(x: Column) -> Column:
    """Round-trip scientific text for the remaining magnitudes (below 1e-10, 8e18 and above).

    Tries 1 to 17 significant digits with ``printf('%.Ne')`` and keeps the first that reads
    back to ``x``. The JVM formatter rounds from its own shortest digits, so in rare cases the
    last digit may differ from the true shortest form; these magnitudes do not occur in money.
    """
    tries = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), F.abs(x)),
    )
    sci = F.try_element_at(F.filter(tries, lambda t: t.cast("double") == F.abs(x)), F.lit(1))
    digits = F.regexp_replace(F.regexp_extract(sci, r"^([0-9.]*)e", 1), r"\.", "")
    exponent = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int")
    return _scientific_text(digits, exponent, x < F.lit(0.0))


def cast_is_java_text(x: Column) -> Column:
    """True when Spark's own cast of ``x`` to string already is Java's shortest text."""
    magnitude = F.abs(x)
    return ((magnitude >= F.lit(1e-10)) & (magnitude < F.lit(1e16))) | (x == F.lit(0.0))


def java_double_text(x: Column) -> Column:
    """Text of a double as Java's ``Double.toString`` specifies it (shortest round trip).

    Inside 1e-10 <= |x| < 1e16 Spark's own cast already prints the shortest form; outside it an
    exact search is used. Null stays null.
    """
    magnitude = F.abs(x)
    fast = (magnitude >= F.lit(1e-10)) & (magnitude < F.lit(1e16))
    special = F.isnan(x) | (magnitude == F.lit(float("inf"))) | (x == F.lit(0.0))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(fast | special, x.cast("string"))
        .when((magnitude >= F.lit(1e16)) & (magnitude < F.lit(8e18)), _shortest_large_integer(x))
        .otherwise(F.coalesce(_shortest_scientific(x), x.cast("string")))
    )


def _java_text(x: float | None) -> str | None:
    """:func:`java_double_text` of one number that plain decimals don't suit."""
    if x is None:
        return None
    if not math.isfinite(x):
        return "NaN" if math.isnan(x) else "Infinity" if x > 0 else "-Infinity"
    sign, digits, exponent = Decimal(repr(x)).normalize().as_tuple()
    first, *others = map(str, digits)
    return f"{'-' * sign}{first}.{''.join(others) or '0'}E{exponent + len(others)}"


def java_double_texts(values: pa.Array) -> pa.Array:
    """:func:`java_double_text` for Arrow columns inside tasks."""
    text = values.cast(pa.string())
    text = pc.if_else(pc.match_substring(text, "."), text, pc.binary_join_element_wise(text, "0", "."))
    size = np.abs(values.to_numpy(zero_copy_only=False))
    other = ~((size >= 1e-3) & (size < 1e7) | (size == 0))
    if not other.any():
        return text
    return pc.replace_with_mask(text, pa.array(other), pa.array([_java_text(x) for x in values.filter(pa.array(other)).to_pylist()], pa.string()))
