"""Outputs that are replaced by publishing new folders, never by deleting old ones.

A published output lives under a base folder: each run writes a fresh folder
``<base>/v<version>-<id>`` (Spark's ``errorifexists`` mode, so nothing is ever overwritten) and
then appends one row to the commit log ``<base>/_commits`` naming it. Readers take the folder of
the greatest committed version. A run that dies before its commit row leaves a folder nobody
reads, and the retry writes a new one, so a retried update never applies twice and no earlier
output is removed. Folders starting with ``_`` are skipped by Spark's readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import epoch_millis

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("committed_ms", T.LongType()),
    ]
)


class Published:
    """Committed versions of an output under ``base``; see the module documentation."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.base}/_commits"

    def commits(self) -> DataFrame:
        """The commit log: one row per published version."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def latest(self) -> tuple[int, str] | None:
        """``(version, folder)`` of the greatest committed version, or None."""
        row = self.commits().agg(
            F.max_by(F.struct("version", "folder"), F.struct("version", -F.col("committed_ms"))).alias("c")
        ).first()["c"]
        return None if row is None else (row["version"], row["folder"])

    def latest_version(self) -> int | None:
        found = self.latest()
        return None if found is None else found[0]

    def folder(self, version: int | None = None) -> str | None:
        """The folder of ``version`` (default: the latest committed one), or None."""
        if version is None:
            found = self.latest()
            return None if found is None else found[1]
        row = (self.commits().where(F.col("version") == F.lit(version))
               .orderBy("committed_ms").select("folder").first())
        return None if row is None else row["folder"]

    def publish(self, write: Callable[[str], None], base_version: int | None = None) -> int:
        """Run ``write(folder)`` into a fresh folder, then commit it as the next version."""
        if base_version is None:
            base_version = self.latest_version()
        version = (base_version or 0) + 1
        folder = f"{self.base}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        write(folder)
        record = self.spark.createDataFrame([(version, folder, epoch_millis())], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.commits_path)
        return version


class VersionedTable(Published):
    """A Parquet table read and then replaced by committed snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        super().__init__(spark, path)
        self.schema = schema

    def read(self, version: int | None = None) -> DataFrame:
        """The latest (or the given) committed snapshot; empty when there is none."""
        folder = self.folder(version)
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder)

    def commit(self, df: DataFrame, base_version: int | None = None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the version after ``base_version`` and commit it; returns the version."""
        def write(folder: str) -> None:
            writer = df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(folder)

        return self.publish(write, base_version)
