"""Columns that a step passes on without touching them, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASIDE = "_aside"


def set_aside(rows: DataFrame, *used: str) -> DataFrame:
    """``rows`` with the columns ``used``, and all others in one that clashes with no name a step gives."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rows.columns) if c not in used]
    return rows.select(*used, F.struct(F.lit(True).alias("row"), *others).alias(ASIDE))


def put_back(rows: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The ``columns`` that were there before :func:`set_aside`, those ``used`` as they are now."""
    return rows.select(*(F.col(c) if c in used else F.col(ASIDE)[f"c{i}"].alias(c) for i, c in enumerate(columns)))
