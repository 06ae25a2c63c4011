"""Cell table jobs and queries: scans, pages, row maps, puts and deletes, totals, families."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import cells as ops
from ledgerflow.schemas import CELL_COLUMNS, CELL_KEY
from ledgerflow.session import run_folder
from ledgerflow.sinks.versioned import VersionedTable
from ledgerflow.plans.tables import read_table

PEOPLE_TABLE = "demo:people"
RESULT_TABLE = "demo:result"
PERSON_COLUMNS = ("people:name", "people:sex", "people:age", "people:height")

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("cell_ts", T.TimestampType()),
    ]
)


def cell_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored cell version of the people table."""
    return read_table(spark, tables_dir, "cell_store").select(*CELL_COLUMNS)


def latest(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Latest cells of the chosen columns (all when empty)."""
    return ops.scan(cell_store(spark, tables_dir), columns)


def cell_table_scan(spark: SparkSession, tables_dir: str, columns: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Latest cells of the chosen ``family:qualifier`` columns."""
    return latest(spark, tables_dir, columns)


def cell_qualifier_filter(spark: SparkSession, tables_dir: str,
                          qualifiers: Sequence[str] = ("age", "height")) -> DataFrame:
    """Latest cells whose qualifier is exactly one of ``qualifiers``."""
    return ops.with_qualifiers(latest(spark, tables_dir), qualifiers)


def cell_row_page(spark: SparkSession, tables_dir: str, columns: Sequence[str] = (),
                  offset: int = 2, limit: int = 5) -> DataFrame:
    """Cells of one page of rows in row-key byte order."""
    return ops.page(latest(spark, tables_dir, columns), offset, limit)


def cells_to_row_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row as a map from ``family:qualifier`` to its latest value."""
    return ops.to_row_maps(latest(spark, tables_dir))


def rows_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, as maps of their columns, flattened back into one record per present cell."""
    return ops.from_row_maps(ops.to_row_maps(latest(spark, tables_dir)))


def cell_get_rows(spark: SparkSession, tables_dir: str,
                  keys: Sequence[str] = ("1", "10", "2", "9", "88888888888")) -> DataFrame:
    """Every latest cell of the given row keys."""
    return ops.get_rows(latest(spark, tables_dir), keys)


def families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared column families: ``table_name, family, max_versions``."""
    return read_table(spark, tables_dir, "cell_families").select("table_name", "family", "max_versions")


def classified_mutations(spark: SparkSession, tables_dir: str, table: str = PEOPLE_TABLE) -> DataFrame:
    """The change log once per mutation id, with a reason for invalid ones."""
    return ops.classify_mutations(read_table(spark, tables_dir, "cell_mutations"), families(spark, tables_dir), table)


def cell_mutation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid mutations, once each, with a reason."""
    return ops.quarantined_mutations(classified_mutations(spark, tables_dir))


def cell_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cells with the valid puts applied."""
    return ops.upsert(latest(spark, tables_dir), ops.valid_mutations(classified_mutations(spark, tables_dir)))


def cell_delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cells without the rows named by row deletes."""
    return ops.delete_rows(latest(spark, tables_dir), ops.valid_mutations(classified_mutations(spark, tables_dir)))


def cell_delete_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cells without the cells named by column deletes."""
    return ops.delete_columns(latest(spark, tables_dir),
                              ops.valid_mutations(classified_mutations(spark, tables_dir)))


def run_mutation_apply(spark: SparkSession, cells: DataFrame, mutations: DataFrame, declared: DataFrame,
                       snapshot_out: str, quarantine_out: str, table: str = PEOPLE_TABLE) -> None:
    """Apply the change log to the latest cells; write the snapshot and the quarantine.

    Both go to new locations (they fail if they exist). Applying the same log to the new
    snapshot again gives the same snapshot.
    """
    classified = ops.classify_mutations(mutations, declared, table).persist()
    try:
        ops.quarantined_mutations(classified).write.mode("errorifexists").parquet(quarantine_out)
        snapshot = ops.apply_mutations(ops.latest_cells(cells.select(*CELL_COLUMNS)),
                                       ops.valid_mutations(classified))
        snapshot.write.mode("errorifexists").parquet(snapshot_out)
    finally:
        classified.unpersist()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A written cell snapshot; all names stay the text that they are."""
    return spark.read.schema(CELL_SCHEMA).parquet(path)


def cell_mutation_apply_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Runs the change-log job into a new folder; returns the new snapshot read back."""
    output = output or run_folder(spark, "cell_mutation_apply_job")
    run_mutation_apply(spark, cell_store(spark, tables_dir), read_table(spark, tables_dir, "cell_mutations"),
                       families(spark, tables_dir), f"{output}/snapshot", f"{output}/quarantine")
    return read_snapshot(spark, f"{output}/snapshot")


def cell_history_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Writes what every valid mutation of the change log changed, with values before and after; returns it read back."""
    output = output or run_folder(spark, "cell_history_job")
    valid = ops.valid_mutations(classified_mutations(spark, tables_dir))
    ops.change_history(latest(spark, tables_dir), valid).write.mode("errorifexists").parquet(f"{output}/history")
    return spark.read.parquet(f"{output}/history")


def cell_compaction_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rewrites the people table without the versions that its families no longer keep; returns it read back."""
    output = output or run_folder(spark, "cell_compaction_job")
    kept = ops.kept_versions(cell_store(spark, tables_dir), families(spark, tables_dir), PEOPLE_TABLE)
    kept.write.mode("errorifexists").parquet(f"{output}/cells")
    return read_snapshot(spark, f"{output}/cells")


class TotalsError(ValueError):
    """Raised when a value to total is not an integer or a total overflows."""


def qualifier_totals(cells: DataFrame, qualifiers: Sequence[str] = ("age", "height"),
                     family: str = "people") -> dict[str, int]:
    """Totals of the integer values of the given qualifiers, as ``total_<qualifier>``.

    One aggregation gives, per qualifier, its cell count, how many values are not integers and
    the overflow-checked sum; only those few numbers reach the driver. Raises
    :class:`TotalsError` before anything is written when a value is bad or a sum overflows.
    A qualifier without cells has no total.
    """
    values = cells.where((F.col("family") == F.lit(family)) & F.col("qualifier").isin(list(qualifiers)))
    stats = ops.integer_text_total(values, "qualifier").collect()
    totals = {}
    for row in stats:
        if row["bad"]:
            raise TotalsError(f"{row['bad']} {family}:{row['qualifier']} values are not integers")
        if row["total"] is None:
            raise TotalsError(f"the total of {family}:{row['qualifier']} overflows 64 bits")
        totals[f"total_{row['qualifier']}"] = row["total"]
    return totals


def run_cell_totals(spark: SparkSession, cells: DataFrame, declared: DataFrame, result_store: str,
                    row_key: str = "1", family: str = "people") -> DataFrame:
    """Put the age and height totals as one row into the result table.

    Only ``people:name, people:sex, people:age, people:height`` are scanned. The result table
    is a :class:`VersionedTable` of cells; the totals are upserted into its latest version, so
    writing the same totals again leaves it unchanged. Returns the cells put.
    """
    if declared.where((F.col("table_name") == F.lit(RESULT_TABLE)) & (F.col("family") == F.lit(family))).isEmpty():
        raise ValueError(f"{RESULT_TABLE} does not declare family {family!r}")
    totals = qualifier_totals(ops.scan(cells, PERSON_COLUMNS))
    put_cells = spark.createDataFrame(
        [(row_key, family, q, str(v)) for q, v in sorted(totals.items())],
        "row_key string, family string, qualifier string, value string",
    )
    table = VersionedTable(spark, result_store, CELL_SCHEMA)
    base = table.latest_version()
    current = table.read(base)
    puts = put_cells.select(
        *CELL_KEY, F.lit(ops.PUT).alias("op"), "value",
        F.current_timestamp().alias("mut_ts"), F.lit(0).cast("long").alias("mut_id"),
    )
    changed = puts.join(current.select(*CELL_KEY, F.col("value").alias("_old")), CELL_KEY, "left") \
        .where(F.col("_old").isNull() | (F.col("_old") != F.col("value"))).drop("_old")
    if not changed.isEmpty():
        table.commit(ops.upsert(current, changed), base)
    return put_cells


def cell_totals_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Runs the totals job against a result table in a new folder; returns the cells put."""
    output = output or run_folder(spark, "cell_totals_job")
    return run_cell_totals(spark, cell_store(spark, tables_dir), families(spark, tables_dir), f"{output}/result")


def cell_totals_row(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The totals job's result row as one wide row: ``row_key, total_age, total_height``."""
    put = cell_totals_job(spark, tables_dir, output)
    return ops.cells_as_rows(put, ["total_age", "total_height"])


class FamilyStore:
    """Declared column families kept as a Parquet folder that only ever grows.

    Extending appends just the families a table lacks, so a repeated request writes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(ops.FAMILY_SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], ops.FAMILY_SCHEMA)

    def seed(self, declared: DataFrame) -> None:
        """Load the declarations of another table, keeping those already stored."""
        new = declared.select("table_name", "family", "max_versions").join(
            self.read().select("table_name", "family"), ["table_name", "family"], "left_anti")
        new.write.mode("append").parquet(self.path)

    def extend(self, table: str, families: Sequence[str]) -> DataFrame:
        """Declare the missing ``families`` of ``table``; returns every declaration after it."""
        new = ops.extend_families(self.spark, self.read(), table, families)
        if not new.isEmpty():
            new.write.mode("append").parquet(self.path)
        return self.read()


def cell_table_extend(spark: SparkSession, tables_dir: str, table: str = PEOPLE_TABLE,
                      families_wanted: Sequence[str] = ("people", "acct", "legacy"),
                      output: str | None = None) -> DataFrame:
    """Declares the requested families (twice, to show a repeat changes nothing)."""
    output = output or run_folder(spark, "cell_table_extend")
    store = FamilyStore(spark, f"{output}/families")
    store.seed(families(spark, tables_dir))
    store.extend(table, families_wanted)
    return store.extend(table, families_wanted)
