from pyspark.sql import functions as F

from ledgerflow.functions.text import split_fields, split_segments, tokens


def test_tokens_split_on_whitespace_runs(spark):
    # made-up posts with blanks, tabs, case and emoji
    df = spark.createDataFrame([(" a  b\tC 🙂 ",), ("",), (None,), ("\t",)], "t string")
    got = [r["k"] for r in df.select(tokens(F.col("t")).alias("k")).collect()]
    assert got == [["a", "b", "C", "🙂"], [], [], []]


def test_split_fields_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a  b ",), ("x.y",)], "t string")
    got = [r["f"] for r in df.select(split_fields(F.col("t"), " ").alias("f")).collect()]
    assert got == [["a", "", "b", ""], ["x.y"]]
    dots = spark.createDataFrame([("x.y",)], "t string").select(split_fields(F.col("t"), ".").alias("f")).first()
    assert dots["f"] == ["x", "y"]


def test_segments_keep_positions(spark):
    df = spark.createDataFrame([("a@#@@#@b@#@",), ("one",), ("",)], "t string")
    got = [r["s"] for r in df.select(split_segments(F.col("t")).alias("s")).collect()]
    assert got == [["a", "", "b", ""], ["one"], [""]]
