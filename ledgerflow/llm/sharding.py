"""A uniformly random shuffle of a table into shards of exact size, in DataFrame operations only.

How many rows every source block gives to every shard is drawn first: the matrix of a uniform shuffle
has hypergeometric counts, whose margins are the blocks' and the shards' sizes. A block then permutes
its rows and deals them out by these counts, the rows are exchanged, and each shard is permuted again.
Counts are drawn for groups of blocks first and then divided within each group, over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.numbering import PLACE_BITS, number_rows
from ledgerflow.session import run_folder

N_SHARDS = 8
#: A block is at most 2 ** BLOCK_BITS consecutive rows of one input partition.
BLOCK_BITS = 16
#: Groups of blocks among which one row of the counting table divides its counts.
FANOUT = 64


def uniform(*salt: Column | int) -> Column:
    """A number in [0, 1) that follows from ``salt``, so that a repeated task draws it again."""
    return F.shiftrightunsigned(F.xxhash64(*[F.lit(s) for s in salt]), 11) * F.lit(2.0**-53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def hypergeometric(places: Column, others: Column, rows: Column, chance: Column) -> Column:
    """How many of ``rows`` random rows take one of ``places``, if ``others`` are free elsewhere.

    The distribution is summed up from its lower end until it passes ``chance`` of the whole. Counts more than
    12 standard deviations from the mean are left out; their probability is below what a double resolves.
    """
    def bounds(d: Column) -> Column:
        mean = d["n"] * d["good"] / F.greatest(d["good"] + d["bad"], F.lit(1.0))
        reach = F.sqrt(mean * d["bad"] / F.greatest(d["good"] + d["bad"], F.lit(1.0))) * 12 + 12
        least = F.greatest(d["n"] - d["bad"], F.floor(mean - reach), F.lit(0.0))
        most = F.least(d["n"], d["good"], F.ceil(mean + reach))
        return F.struct(d["good"], d["bad"], d["n"], least.cast("long").alias("least"), most.cast("long").alias("most"))

    def walk(d: Column, wanted: Column) -> Column:
        """Weight of all counts, and how many counts are passed while the running weight is at most ``wanted``."""
        def step(state: Column, k: Column) -> Column:
            upto = state["upto"] + state["weight"]
            more = state["weight"] * (d["good"] - k) * (d["n"] - k) / ((k + 1.0) * (d["bad"] - d["n"] + k + 1.0))
            return F.struct(more.alias("weight"), upto.alias("upto"), (state["passed"] + (upto <= wanted).cast("long")).alias("passed"))

        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("upto"), F.lit(0).cast("long").alias("passed"))
        return F.aggregate(F.sequence(d["least"], d["most"]), start, step)

    def drawn(d: Column) -> Column:
        passed = let(walk(d, F.lit(-1.0))["upto"] * chance, lambda wanted: walk(d, wanted)["passed"])
        return F.least(d["least"] + passed, d["most"])

    figures = F.struct(places.cast("double").alias("good"), others.cast("double").alias("bad"), rows.cast("double").alias("n"))
    return let(figures, lambda d: let(bounds(d), drawn))


def deal(children: Column, places: Column, *salt: Column | int) -> Column:
    """Divide ``places`` (free per shard) among ``children`` (``node``, ``rows``): ``node`` and ``counts`` per shard."""
    def next_shard(child: Column, state: Column, free: Column) -> Column:
        others = state["others"] - free
        chance = uniform(*salt, child["node"], F.size(state["counts"]))
        return let(
            hypergeometric(free, others, state["rows"], chance),
            lambda taken: F.struct((state["rows"] - taken).alias("rows"), others.alias("others"), F.concat(state["counts"], F.array(taken)).alias("counts")),
        )

    def next_child(state: Column, child: Column) -> Column:
        everywhere = F.aggregate(state["places"], F.lit(0).cast("long"), lambda a, b: a + b)
        start = F.struct(child["rows"].alias("rows"), everywhere.alias("others"), F.array().cast("array<long>").alias("counts"))
        counts = F.aggregate(state["places"], start, lambda s, free: next_shard(child, s, free), lambda s: s["counts"])
        return let(
            counts,
            lambda c: F.struct(
                F.zip_with(state["places"], c, lambda a, b: a - b).alias("places"),
                F.concat(state["dealt"], F.array(F.struct(child["node"].alias("node"), c.alias("counts")))).alias("dealt"),
            ),
        )

    start = F.struct(places.alias("places"), F.array().cast("array<struct<node: long, counts: array<long>>>").alias("dealt"))
    return F.aggregate(children, start, next_child, lambda s: s["dealt"])


def communication_matrix(blocks: DataFrame, places: list[int], seed: int = 0) -> DataFrame:
    """``block`` and ``counts``: the rows it gives to each shard, drawn as a uniform shuffle would deal them.

    ``blocks`` has ``block`` (from 0, gaps allowed) and ``rows``; ``places`` are the shards' sizes, which add up
    to all rows. Every block gives all its rows and every shard is filled exactly.
    """
    last = blocks.agg(F.max("block")).first()[0] or 0
    levels = 1
    while FANOUT**levels <= last:
        levels += 1
    dealt = blocks.sparkSession.range(1).select(F.col("id").alias("block"), F.array(*[F.lit(p).cast("long") for p in places]).alias("counts"))
    for level in reversed(range(levels)):
        node = F.floor(F.col("block") / FANOUT**level)
        sizes = blocks.groupBy(node.alias("node")).agg(F.sum("rows").alias("rows"))
        families = sizes.groupBy(F.floor(F.col("node") / FANOUT).alias("block")).agg(F.sort_array(F.collect_list(F.struct("node", "rows"))).alias("children"))
        shares = dealt.join(families, "block").select(F.explode(deal(F.col("children"), F.col("counts"), seed, level)).alias("share"))
        dealt = shares.select(F.col("share.node").alias("block"), "share.counts")
    return dealt


def shuffle_into_shards(rows: DataFrame, n_shards: int = N_SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in it, from 0 without gaps) to every row.

    Every order of the rows is equally likely. Shard sizes differ by one row at most; with fewer rows than shards
    some stay empty. Values don't matter: nulls, ties and repeated rows are rows like any other. Columns of
    ``rows`` that are called ``shard`` or ``slot`` are replaced. Rows are written twice on the way, so give
    large values a key and join them afterwards. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "shards")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    rows.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("id")).write.parquet(folder)
    written = spark.read.parquet(folder)
    task, place = F.shiftright("id", PLACE_BITS), F.col("id").bitwiseAND((1 << PLACE_BITS) - 1)
    most, n_rows = written.agg(F.max(place), F.count("*")).first()
    written = written.withColumn("block", task * (((most or 0) >> BLOCK_BITS) + 1) + F.shiftright(place, BLOCK_BITS))
    places = [n_rows // n_shards + (s < n_rows % n_shards) for s in range(n_shards)]
    matrix = communication_matrix(written.groupBy("block").agg(F.count("*").alias("rows")), places, seed)
    within = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    ends = F.transform(F.sequence(F.lit(1), F.lit(n_shards)), lambda s: F.aggregate(F.slice("counts", 1, s), F.lit(0).cast("long"), lambda a, b: a + b))
    dealt = (
        written.withColumn("turn", F.row_number().over(within))
        .join(matrix.select("block", ends.alias("ends")), "block")
        .select("row", F.size(F.filter("ends", lambda end: end < F.col("turn"))).alias("shard"), F.xxhash64(F.lit(seed + 1), "id").alias("order"))
    )
    return number_rows(dealt, ["shard"], ["order"]).select("row.*", "shard", F.col("row_no").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into shards with equal numbers of rows.

    ``size`` is the UTF-8 length of the text plus 1 and ``text_crc32`` its checksum; null counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shuffle_into_shards(docs).select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
