import pytest
from pyspark.sql import types as T

from ledgerflow.sinks.versioned import VersionedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_versions_replace_without_deleting(spark, out):
    table = VersionedTable(spark, f"{out}/t", SCHEMA)
    assert table.latest_version() is None and table.read().count() == 0
    first = table.commit(spark.createDataFrame([("a", 1)], SCHEMA))
    second = table.commit(spark.createDataFrame([("a", 2), ("b", 3)], SCHEMA), first)
    assert (first, second) == (1, 2)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 2), ("b", 3)]
    assert [tuple(r) for r in table.read(1).collect()] == [("a", 1)]
    # a folder written by a run that never committed is not read
    spark.createDataFrame([("z", 9)], SCHEMA).write.parquet(f"{out}/t/v000003-orphan")
    assert table.latest_version() == 2
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 2), ("b", 3)]
