import datetime as dt
import math
import random
import struct
from decimal import Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.dates import mdy_date
from ledgerflow.functions.numbers import decimal_or_null, int32_or_null, java_double_text


def java_text(x: float) -> str:
    """Java's Double.toString, built from Python's shortest round-trip repr."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "0.0" if math.copysign(1, x) > 0 else "-0.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)
    d = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, d.digits)).rstrip("0") or "0"
    exponent = d.exponent + len(d.digits) - 1
    return ("-" if x < 0 else "") + digits[0] + "." + (digits[1:] or "0") + "E" + str(exponent)


def _texts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r["s"] for r in df.select(java_double_text(F.col("x")).alias("s")).collect()]


def test_java_text_examples(spark):
    values = [100.0, 112.0, 12.0, 1.0e7, 1.0e-4, 0.001, 1111.111111111111, 400000.0, -0.0, 5e-324, 2e23,
              123456789012345678.0, float("nan"), 9999999.999999998]
    assert _texts(spark, values) == [java_text(v) for v in values]
    assert _texts(spark, [1.0e7, 1.0e-4]) == ["1.0E7", "1.0E-4"]


def test_java_text_random_bits(spark):
    rng = random.Random(11)
    values = [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(20000)]
    assert _texts(spark, values) == [java_text(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=50))
def test_java_text_property(spark, values):
    assert _texts(spark, values) == [java_text(v) for v in values]


def test_decimal_parsing(spark):
    cases = {"4.0e+05": 400000.0, "+5": 5.0, "1.": 1.0, ".5": 0.5, "-1": -1.0, "NaN": None, "n/a": None,
             "": None, " 5": None, "1e400": None, "0x10": None, "Infinity": None, "5d": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", decimal_or_null(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_int32_parsing(spark):
    cases = {"30": 30, "-1": -1, "1.5": None, "2147483647": 2147483647, "2147483648": None,
             "0030": 30, "99999999999999999999999": None, "x": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["i"] for r in df.select("t", int32_or_null(F.col("t")).alias("i")).collect()}
    assert got == cases


def test_mdy_dates_roll_over(spark):
    cases = {
        "9-20-2015": dt.date(2015, 9, 20),
        "09-05-2015": dt.date(2015, 9, 5),
        "2-30-2015": dt.date(2015, 3, 2),
        "0-10-2015": dt.date(2014, 12, 10),
        "12-0-2015": dt.date(2015, 11, 30),
        "13-1-2001": dt.date(2002, 1, 1),
        "1-1-15": None,
        "2015-01-01": None,
        "1-1-2015x": None,
        " 1-1-2015": None,
        "soon": None,
        "123-1-2015": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", mdy_date(F.col("t")).alias("d")).collect()}
    assert got == cases
