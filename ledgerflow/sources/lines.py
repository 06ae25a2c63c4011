"""Line sources.

Raw inputs arrive as text lines. They are read either from text files (one row per line, with
the file they came from) or from a Parquet table of ``line_id, src_file, value`` that an upstream
loader produced. Both give the same three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of lines: ``line_id, src_file, value``."""
    return spark.read.parquet(path).select("line_id", "src_file", "value")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path`` (a file, folder or glob).

    ``src_file`` is the file's path. ``line_id`` is unique and increases within a file, but is
    not dense: it is built from the task and the row's position, without a shuffle.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("src_file"),
        F.col("value"),
    )


def read_filed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of text files that lie in folders named ``src_file=<name>``: ``src_file, value``.

    Names are read as text, so ``01`` stays as it is.
    """
    return spark.read.schema("value string, src_file string").text(path).select("src_file", "value")
