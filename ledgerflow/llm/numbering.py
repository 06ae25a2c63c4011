"""Gapless row numbers in a global order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import run_folder

#: ``monotonically_increasing_id`` holds a row's place in its task's partition in these bits.
PLACE_BITS = 33


def number_rows(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``row_no``, each row's place from 0 in its group, and ``n_rows``, the size of the group.

    Places follow ``order`` ascending, nulls first; null is a group like any other. Rows that are equal
    in all these columns take their places in any order and may lie in different tasks. The sorted rows
    are written to the session's shared folder once; what is counted afterwards is one row for each
    task and group.
    """
    folder = run_folder(rows.sparkSession, "numbered")
    place = F.monotonically_increasing_id().bitwiseAND((1 << PLACE_BITS) - 1)
    (
        rows.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*group, *order, "_tie")
        .sortWithinPartitions(*group, *order)
        .drop("_tie")
        .withColumns({"_task": F.spark_partition_id(), "_place": place})
        .write.parquet(folder)
    )
    written = rows.sparkSession.read.parquet(folder)
    whole = Window.partitionBy(*group or [F.lit(0)])
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        written.groupBy(*group, "_task")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .withColumns({"_before": F.coalesce(F.sum("_rows").over(before), F.lit(0)), "n_rows": F.sum("_rows").over(whole)})
        .select(F.col("_task").alias("_run_task"), *[F.col(g).alias(f"_run_{g}") for g in group], "_first", "_before", "n_rows")
    )
    same = F.col("_task") == F.col("_run_task")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_run_{g}"))
    return written.join(runs, same).select(*rows.columns, (F.col("_before") + F.col("_place") - F.col("_first")).alias("row_no"), "n_rows")
