"""Sparse wide-column tables kept as one row per cell.

A table is a DataFrame of ``row_key, family, qualifier, value, tags, cell_ts``, one row per
stored cell version; a cell is absent rather than null. Only the latest version (greatest
``cell_ts``) of each ``row_key, family, qualifier`` counts. Column names are
``family:qualifier``, split at the first colon.

Every operation is a DataFrame transform: selects and pages are filters, aggregations and semi
joins; puts and deletes are anti joins and unions over the cell key. Only bounded metadata
reaches the driver (one count per file when locating the ends of a page). Callers write results
to a new location with an ordinary Spark writer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schemas import CELL_COLUMNS, CELL_KEY
from ledgerflow.functions.numbers import INTEGER_PATTERN
from ledgerflow.session import default_parallelism, run_folder

# Mutation operations a change log may carry.
PUT, DELETE_COLUMN, DELETE_ROW = "put", "delete_column", "delete_row"

FAMILY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("max_versions", T.IntegerType()),
    ]
)


def parse_columns(columns: Iterable[str]) -> list[tuple[str, str]]:
    """``family:qualifier`` names to pairs, split at the first colon.

    A name without a colon is an error; ``people:a:b`` is family ``people``, qualifier ``a:b``.
    """
    pairs = []
    for name in columns:
        if ":" not in name:
            raise ValueError(f"column name {name!r} has no family:qualifier colon")
        family, qualifier = name.split(":", 1)
        pairs.append((family, qualifier))
    return pairs


def column_predicate(columns: Iterable[str]) -> Column | None:
    """A filter keeping the chosen columns, or None for every column.

    Written as ``family IN (...) AND (family = f AND qualifier = q OR ...)`` so that it reaches
    the Parquet reader (and prunes ``family`` partitions when the table is partitioned by it).
    """
    pairs = parse_columns(columns)
    if not pairs:
        return None
    families = sorted({f for f, _ in pairs})
    exact = None
    for family, qualifier in dict.fromkeys(pairs):
        term = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
        exact = term if exact is None else (exact | term)
    return F.col("family").isin(families) & exact


def latest_cells(cells: DataFrame) -> DataFrame:
    """The latest version of every cell: for each cell key, the row with the greatest ``cell_ts``.

    One aggregation on the cell key, combined within each task first, so a cell with many
    versions ships one partial row per task.
    """
    latest = cells.groupBy(*CELL_KEY).agg(F.max(F.struct("cell_ts", "value", "tags")).alias("_v"))
    return latest.select(*CELL_KEY, "_v.value", "_v.tags", "_v.cell_ts")


def kept_versions(cells: DataFrame, declared: DataFrame, table: str) -> DataFrame:
    """The cell versions that the families declared for ``table`` keep: their latest ``max_versions``.

    A limit below 1 counts as 1. Families that aren't declared keep every version. Ranking stops at
    the largest limit in each task before the shuffle, so a cell with very many versions stays cheap.
    """
    limits = (
        declared.where(F.col("table_name") == F.lit(table))
        .groupBy("family")
        .agg(F.greatest(F.max("max_versions"), F.lit(1)).alias("_limit"))
    )
    largest = limits.agg(F.max("_limit")).first()[0]
    if largest is None:
        return cells
    newest = F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy(F.col("cell_ts").desc()))
    ranked = cells.join(limits.select("family"), "family", "left_semi").withColumn("_rank", newest).where(F.col("_rank") <= largest)
    limited = ranked.join(limits, "family").where(F.col("_rank") <= F.col("_limit")).select(*cells.columns)
    return limited.unionByName(cells.join(limits, "family", "left_anti"))


def scan(cells: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Latest cells of the chosen ``family:qualifier`` columns (an empty list means all).

    The column filter runs before the latest-version aggregation, at the scan.
    """
    predicate = column_predicate(columns)
    chosen = cells if predicate is None else cells.where(predicate)
    return latest_cells(chosen.select(*CELL_COLUMNS))


def cells_as_of(cells: DataFrame, lookups: DataFrame, slice_length: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """For each lookup (``lookup_id, row_key, asked_ts``), the cells its row held at the time asked for.

    One row per lookup and cell with a version at or before ``asked_ts``: the lookup's columns, ``family``,
    ``qualifier``, and ``value`` and ``cell_ts`` of the latest such version. Versions and lookups of a cell are merged in
    order of time, never compared pair by pair. Time is cut into slices that are merged by different tasks; a
    slice starts with the latest version from before it. So a cell with very many versions or lookups is shared
    by as many tasks as it has slices.
    """
    length = slice_length // dt.timedelta(microseconds=1)
    versions = cells.select(*CELL_KEY, F.floor(F.unix_micros("cell_ts") / length).alias("slice"), F.struct("cell_ts", "value").alias("version"))
    lookup = F.struct("lookup_id", "asked_ts").alias("lookup")
    asked = lookups.select("row_key", F.floor(F.unix_micros("asked_ts") / length).alias("slice"), lookup)
    asked = asked.join(cells.select(*CELL_KEY).distinct(), "row_key")

    last = versions.groupBy(*CELL_KEY, "slice").agg(F.max("version").alias("version"))
    slices = last.unionByName(asked.select(*CELL_KEY, "slice").distinct(), allowMissingColumns=True)
    slices = slices.groupBy(*CELL_KEY, "slice").agg(F.max("version").alias("version"))
    before = Window.partitionBy(*CELL_KEY).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = slices.withColumn("version", F.last("version", ignorenulls=True).over(before))

    merged = versions.unionByName(opening.where("version IS NOT NULL")).unionByName(asked, allowMissingColumns=True)
    in_time = Window.partitionBy(*CELL_KEY, "slice").orderBy(F.coalesce("version.cell_ts", "lookup.asked_ts"), F.col("lookup").isNotNull())
    held = F.last("version", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    found = merged.withColumn("version", held).where("lookup IS NOT NULL AND version IS NOT NULL")
    return found.select("lookup.lookup_id", "row_key", "lookup.asked_ts", "family", "qualifier", "version.value", "version.cell_ts")


def with_qualifiers(cells: DataFrame, qualifiers: Iterable[str] = ("age", "height")) -> DataFrame:
    """Cells whose qualifier is exactly one of ``qualifiers``, in any family."""
    return cells.where(F.col("qualifier").isin(list(qualifiers)))


def keys_at(keys: DataFrame, positions: list[int], scratch: str | None = None) -> list[str | None]:
    """The row keys at 1-based ``positions`` in byte order, found without a single-task sort.

    The keys are range-partitioned and written, sorted, to ``scratch`` (a fresh folder in the
    shared checkpoint folder by default), which fixes the ranges and cuts the lineage. One small
    aggregate gives each file's key count and first key; the running counts (one row per file)
    point at the file holding a position, and only that file is read to find its key. A position
    outside of the keys gives None.
    """
    spark = keys.sparkSession
    if scratch is None:
        scratch = run_folder(spark, "row_keys")
    parts = max(default_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys.select("row_key").repartitionByRange(parts, "row_key").sortWithinPartitions("row_key") \
        .write.mode("errorifexists").parquet(scratch)
    stored = spark.read.parquet(scratch).withColumn("_file", F.input_file_name())
    files = stored.groupBy("_file").agg(F.count(F.lit(1)).alias("n"), F.min("row_key").alias("first")).orderBy("first").collect()

    def find(position: int) -> str | None:
        before = 0
        for row in files if position > 0 else ():
            if before + row["n"] >= position:
                inside = spark.read.parquet(row["_file"]).orderBy("row_key")
                return inside.offset(position - before - 1).limit(1).first()["row_key"]
            before += row["n"]
        return None

    return [find(position) for position in positions]


def page(cells: DataFrame, offset: int, limit: int, scratch: str | None = None) -> DataFrame:
    """Cells of one page of rows, rows ordered by the bytes of their key.

    Skips ``offset`` rows (none when ``offset <= 0``) and keeps the next ``limit`` rows (all
    the rest when ``limit <= 0``). The keys before and at the end of the page are found with
    :func:`keys_at`; the page is the range between them, a filter that reaches the scan.
    """
    offset, limit = max(int(offset), 0), max(int(limit), 0)
    if not offset and not limit:
        return cells
    before, last = keys_at(cells.select("row_key").dropna().distinct(), [offset, offset + limit if limit else 0], scratch)
    if offset and before is None:
        return cells.limit(0)
    if before is not None:
        cells = cells.where(F.col("row_key") > F.lit(before))
    return cells if last is None else cells.where(F.col("row_key") <= F.lit(last))


def to_row_maps(cells: DataFrame) -> DataFrame:
    """One row per row key: ``cells``, a map from ``family:qualifier`` to value."""
    entries = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    return cells.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entries)).alias("cells"))


def to_wide(row_maps: DataFrame, column_names: list[str]) -> DataFrame:
    """Row maps laid out wide: one string column per ``family:qualifier``, null when absent."""
    return row_maps.select("row_key", *[F.col("cells")[name].alias(name) for name in column_names])


def from_row_maps(row_maps: DataFrame) -> DataFrame:
    """Row maps to one record per present cell, whatever the number of columns."""
    name = F.col("column")
    return row_maps.select("row_key", F.explode("cells").alias("column", "value")).where("value is not null").select(
        "row_key",
        F.substring_index(name, ":", 1).alias("family"),
        F.expr("substring(`column`, instr(`column`, ':') + 1)").alias("qualifier"),
        "value",
    )


def from_wide(wide: DataFrame, key: str = "row_key") -> DataFrame:
    """Wide rows to one record per present cell: ``row_key, family, qualifier, value``.

    Nulls give no record; empty strings do.
    """
    value_columns = [c for c in wide.columns if c != key]
    long = wide.unpivot([key], value_columns, "column", "value").where(F.col("value").isNotNull())
    name = F.col("column")
    return long.select(
        F.col(key).alias("row_key"),
        F.substring_index(name, ":", 1).alias("family"),
        F.expr("substring(`column`, instr(`column`, ':') + 1)").alias("qualifier"),
        "value",
    )


def get_rows(cells: DataFrame, keys: Iterable[str] | DataFrame) -> DataFrame:
    """Every cell of the given row keys; unknown keys give nothing, repeated keys count once.

    A key list becomes an ``IN`` filter that reaches the scan; a key DataFrame is a semi join.
    """
    if isinstance(keys, DataFrame):
        return cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    key_list = list(dict.fromkeys(keys))
    if not key_list:
        return cells.limit(0)
    return cells.where(F.col("row_key").isin(key_list))


def classify_mutations(mutations: DataFrame, families: DataFrame, table: str) -> DataFrame:
    """The change log once per ``mut_id``, with ``reason`` null for a valid mutation.

    Valid: ``op`` exactly put, delete_column or delete_row; a put needs family, qualifier and
    value, and its family declared for ``table``; a delete_column needs family and qualifier.
    A table declares few families, so Spark ships them to the mutations rather than shuffle.
    """
    unique = mutations.dropDuplicates(["mut_id"])
    declared = families.where(F.col("table_name") == F.lit(table)).select("family").distinct()
    checked = unique.join(declared.withColumn("_declared", F.lit(True)), "family", "left")
    op = F.col("op")
    reason = (
        F.when(~op.isin(PUT, DELETE_COLUMN, DELETE_ROW), F.lit("unknown op"))
        .when((op == PUT) & F.col("family").isNull(), F.lit("put without family"))
        .when((op == PUT) & F.col("qualifier").isNull(), F.lit("put without qualifier"))
        .when((op == PUT) & F.col("value").isNull(), F.lit("put without value"))
        .when((op == PUT) & ~F.coalesce(F.col("_declared"), F.lit(False)), F.lit("family not declared"))
        .when((op == DELETE_COLUMN) & (F.col("family").isNull() | F.col("qualifier").isNull()),
              F.lit("delete_column without family or qualifier"))
    )
    return checked.select(
        "mut_id", "op", "row_key", "family", "qualifier", "value", "mut_ts", reason.alias("reason")
    )


def valid_mutations(classified: DataFrame) -> DataFrame:
    """The valid mutations of :func:`classify_mutations`."""
    return classified.where(F.col("reason").isNull()).drop("reason")


def quarantined_mutations(classified: DataFrame) -> DataFrame:
    """The invalid mutations of :func:`classify_mutations`, with their reason."""
    return classified.where(F.col("reason").isNotNull())


def _last_put_per_cell(valid: DataFrame) -> DataFrame:
    puts = valid.where(F.col("op") == PUT)
    last = puts.groupBy(*CELL_KEY).agg(F.max(F.struct("mut_ts", "mut_id", "value")).alias("_m"))
    return last.select(
        *CELL_KEY,
        F.col("_m.value").alias("value"),
        F.lit(None).cast("string").alias("tags"),
        F.col("_m.mut_ts").alias("cell_ts"),
    )


def upsert(cells: DataFrame, valid: DataFrame) -> DataFrame:
    """Insert or replace cells from the valid puts; every other cell stays as stored.

    For a cell with several puts, the one with the greatest ``mut_ts``, then ``mut_id`` wins.
    Applying the same puts again changes nothing.
    """
    new = _last_put_per_cell(valid)
    kept = cells.join(new.select(*CELL_KEY), CELL_KEY, "left_anti")
    return kept.select(*CELL_COLUMNS).unionByName(new.select(*CELL_COLUMNS))


def delete_rows(cells: DataFrame, valid: DataFrame) -> DataFrame:
    """Remove every cell of the rows named by ``delete_row`` mutations."""
    rows = valid.where(F.col("op") == DELETE_ROW).select("row_key").distinct()
    return cells.join(rows, "row_key", "left_anti")


def delete_columns(cells: DataFrame, valid: DataFrame) -> DataFrame:
    """Remove the single cells named by ``delete_column`` mutations."""
    targets = (
        valid.where((F.col("op") == DELETE_COLUMN) & F.col("family").isNotNull() & F.col("qualifier").isNotNull())
        .select(*CELL_KEY)
        .distinct()
    )
    return cells.join(targets, CELL_KEY, "left_anti")


def _later(a_ts: Column, a_id: Column, b_ts: Column, b_id: Column) -> Column:
    return (a_ts > b_ts) | ((a_ts == b_ts) & (a_id > b_id))


def apply_mutations(cells: DataFrame, valid: DataFrame) -> DataFrame:
    """Apply puts, column deletes and row deletes in ``mut_ts, mut_id`` order.

    A cell's final state comes from the last mutation touching it: a put sets its value (with
    ``cell_ts = mut_ts`` and no tags); a column delete of it, or a row delete of its row,
    removes it. Untouched cells keep their stored values and puts create new cells and rows.
    Built from two aggregations of the change log and two joins; the row-delete side has one
    row per deleted row key.
    """
    cell_level = valid.where(F.col("op").isin(PUT, DELETE_COLUMN))
    last_cell = cell_level.groupBy(*CELL_KEY).agg(
        F.max(F.struct("mut_ts", "mut_id", "op", "value")).alias("_m")
    )
    last_row_delete = (
        valid.where(F.col("op") == DELETE_ROW)
        .groupBy("row_key")
        .agg(F.max(F.struct("mut_ts", "mut_id")).alias("_rd"))
    )
    merged = cells.join(last_cell, CELL_KEY, "full_outer").join(last_row_delete, "row_key", "left")
    m, rd = F.col("_m"), F.col("_rd")
    cell_wins = m.isNotNull() & (rd.isNull() | _later(m["mut_ts"], m["mut_id"], rd["mut_ts"], rd["mut_id"]))
    from_put = cell_wins & (m["op"] == PUT)
    stored = m.isNull() & rd.isNull() & F.col("cell_ts").isNotNull()
    result = merged.where(from_put | stored)
    return result.select(
        *CELL_KEY,
        F.when(from_put, m["value"]).otherwise(F.col("value")).alias("value"),
        F.when(from_put, F.lit(None).cast("string")).otherwise(F.col("tags")).alias("tags"),
        F.when(from_put, m["mut_ts"]).otherwise(F.col("cell_ts")).alias("cell_ts"),
    )


def _latest_before(rows: DataFrame, keys: list[str], order: list[Column], slice_micros: int, what: Column) -> DataFrame:
    """``rows`` with ``found``: the last non-null ``what`` of the same keys that stands strictly before each row in ``order``.

    The first of ``order`` is a number of microseconds. Rows are merged in slices of that time by different tasks, and
    each slice gets what the ones before it end with, so keys with very many rows are shared by several tasks.
    """
    rows = rows.withColumn("_slice", F.floor(order[0] / slice_micros)).withColumn("_what", what)
    last = F.max(F.when(F.col("_what").isNotNull(), F.struct(*order, F.col("_what").alias("what")))).alias("last")
    slices = rows.groupBy(*keys, "_slice").agg(last)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = slices.select(*keys, "_slice", F.last("last", ignorenulls=True).over(earlier)["what"].alias("_opening"))
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = F.coalesce(F.last("_what", ignorenulls=True).over(inside), F.col("_opening"))
    return rows.join(opening, [*keys, "_slice"]).withColumn("found", found).drop("_slice", "_what", "_opening")


def change_history(cells: DataFrame, valid: DataFrame, slice_length: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """What every valid mutation changed: ``mut_id, mut_ts, row_key, family, qualifier, old_value, new_value``.

    ``cells`` holds the latest cells before the log, which is applied in ``mut_ts, mut_id`` order. A put gives one row, a
    delete one for each cell that it removes; ``old_value`` is null for a cell that didn't exist, ``new_value`` for a
    deleted one. A row delete isn't compared with every cell of its row: each value looks for the next delete of
    its row, which is the only one that can remove it.
    """
    micros = slice_length // dt.timedelta(microseconds=1)
    at, number = F.col("at"), F.col("mut_id")
    timed = valid.withColumn("at", F.unix_micros("mut_ts"))
    stored = cells.join(valid.select("row_key").distinct(), "row_key", "left_semi").select(
        *CELL_KEY, "value", F.lit(-(2**63)).cast("long").alias("at"))
    new_value = F.when(F.col("op") == PUT, F.col("value")).alias("value")
    written = timed.where(F.col("op").isin(PUT, DELETE_COLUMN)).select(*CELL_KEY, "op", new_value, "at", "mut_id", "mut_ts")
    events = written.unionByName(stored, allowMissingColumns=True)

    deletes = timed.where(F.col("op") == DELETE_ROW).select("row_key", "op", "at", "mut_id", "mut_ts")
    values = events.where("value IS NOT NULL").join(deletes.select("row_key").distinct(), "row_key", "left_semi")
    backwards = [F.bitwise_not(at), F.bitwise_not(number)]
    delete = F.when(F.col("op") == DELETE_ROW, F.struct("op", "at", "mut_id", "mut_ts"))
    ended = _latest_before(values.unionByName(deletes, allowMissingColumns=True), ["row_key"], backwards, micros, delete)
    removed = ended.where("value IS NOT NULL AND found IS NOT NULL").select(*CELL_KEY, "found.*").distinct()

    ordered = events.unionByName(removed, allowMissingColumns=True)
    changes = _latest_before(ordered, CELL_KEY, [at, number], micros, F.struct("value"))
    return changes.where("op = 'put' OR (op IS NOT NULL AND found.value IS NOT NULL)").select(
        "mut_id", "mut_ts", *CELL_KEY, F.col("found.value").alias("old_value"), F.col("value").alias("new_value"))


def integer_text_total(values: DataFrame, label_col: str, value_col: str = "value") -> DataFrame:
    """Per label: cell count, count of values that are not integers, and the 64-bit sum.

    A value counts as an integer when, without surrounding spaces, it is an optionally signed run
    of digits that fits 64 bits. ``total`` is null when the whole sum doesn't fit; sums on the way may pass
    that range, so the order of the rows doesn't matter.
    """
    text = F.trim(F.col(value_col))
    number = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    return values.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(number.isNull(), F.lit(1))).alias("bad"),
        F.sum(number.cast("decimal(19,0)")).try_cast("bigint").alias("total"),
    )


def cells_as_rows(cells: DataFrame, qualifiers: list[str]) -> DataFrame:
    """One row per row key with one column per listed qualifier (null when absent).

    A pivot over known qualifier names, so Spark needs no pass to discover them; used to show a
    result table's totals as one row.
    """
    return cells.groupBy("row_key").pivot("qualifier", qualifiers).agg(F.first("value"))


def extend_families(spark: SparkSession, declared: DataFrame, table: str, families: Iterable[str]) -> DataFrame:
    """The requested families that ``table`` does not declare yet, with ``max_versions`` 1."""
    wanted = spark.createDataFrame([(table, f, 1) for f in dict.fromkeys(families)], FAMILY_SCHEMA)
    return wanted.join(declared.select("table_name", "family"), ["table_name", "family"], "left_anti")
