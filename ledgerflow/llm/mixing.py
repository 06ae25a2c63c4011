"""Mixing the sources of a corpus to target weights, in DataFrame operations only.

The mix is dealt in blocks of ``BLOCK_WORDS`` words. Sainte-Laguë apportionment gives every source a
whole number of blocks, then divides a source's blocks among its shards of about ``SHARD_DOCS``
documents. A shard lines up its documents in a seeded order, repeated end to end, cuts the line into
blocks and takes its quota from a seeded start on. What a document gives then follows from its place
in the line, so no task sees more than a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.columns import put_back, set_aside
from ledgerflow.session import run_folder

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
#: Times that a source, and so any document, may be repeated.
MOST_PASSES = 3
BLOCK_WORDS = 8
SHARD_DOCS = 1000
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def highest_quotients(parties: DataFrame, votes: str, seats: str, party: str, group: list[str]) -> DataFrame:
    """Sainte-Laguë: column ``quota``, each party's share of its group's ``seats``.

    The seats go to the highest quotients ``votes / (k - 1/2)``, k being 1, 2, 3 and so on. Rounding
    proportional shares for half a seat per party more and less bounds each quota from both sides;
    only the few seats between the bounds are ranked. Parties of a group without votes get none.
    """
    whole = Window.partitionBy(*group)
    share = lambda more: F.floor(F.coalesce(F.try_divide(F.col(votes) * (F.col(seats) + more), "all_votes"), F.lit(0.0)) + 0.5)
    bounded = (
        parties.withColumns({"all_votes": F.sum(F.col(votes).cast("double")).over(whole), "half": F.count("*").over(whole) / 2})
        .withColumn("sure", F.greatest(share(-F.col("half")) - 1, F.lit(0)))
        .withColumn("open", F.col(seats) - F.sum("sure").over(whole))
        .withColumn("most", F.when(F.col(votes) > 0, share(F.col("half")) + 1).otherwise(0))
    )
    contested = bounded.where("most > sure").withColumn("k", F.explode(F.sequence(F.col("sure") + 1, "most")))
    ranked = contested.withColumn("place", F.row_number().over(whole.orderBy((F.col(votes) / (F.col("k") - 0.5)).desc(), party)))
    won = ranked.where(F.col("place") <= F.col("open")).groupBy(*group, party).agg(F.count("*").alias("won"))
    return (
        bounded.join(won, [*group, party], "left")
        .withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0)))
        .drop("all_votes", "half", "sure", "open", "most", "won")
    )


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``source_no`` and ``target`` to one row per source with its ``source_size``.

    The sources share the size of the corpus by weight. A target stops at ``MOST_PASSES`` times the
    source's size, and the others share the excess by weight: in the order of limit per weight,
    the sources that reach their limit come first, and the words left per weight peak where the
    limits stop to bind. The windows hold one row per source, not documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.col("source_no") - 1, F.lit(len(WEIGHTS))) + 1)
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (
        sources.withColumn("source_no", F.row_number().over(order))
        .withColumns({"weight": weight, "most": F.col("source_size") * MOST_PASSES})
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .drop("weight", "most", "level")
    )


def plan_mix(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Add to every row of ``docs`` (``doc_id``, ``text``, ``source``) what a mix takes from it.

    New columns: ``size`` (words of the text), ``source_size``, ``target`` (words wanted of its
    source) and ``taken`` (words the mix takes, repeats counted); ``place``, ``shard_size``,
    ``begin`` and ``end`` say where on the shard's repeated line the document and the taken words
    lie. Null is a source of its own. Texts without words, null included, have size 0 and give
    nothing. Reruns agree; equal rows are interchangeable. An empty table gives an empty result.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.withColumns({"size": n_words("text"), "order": order})
    counted = sized.select("source", "size", "order").checkpoint()
    # Written out, the sources have a known size: Spark then sends them to the documents instead of shuffling by source.
    folder = run_folder(docs.sparkSession, "mixed_sources")
    source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / SHARD_DOCS).alias("n_shards"))).write.parquet(folder)
    sources = docs.sparkSession.read.parquet(folder)
    all_words = Window.partitionBy(F.lit(0))
    blocks = F.round(F.sum("source_size").over(all_words) / block_words)
    quotas = highest_quotients(sources.withColumns({"all": F.lit(0), "seats": blocks}), "target", "seats", "source_no", ["all"])

    def placed(rows: DataFrame) -> DataFrame:
        """Rows with their source's figures and their shard."""
        known = sources.withColumnRenamed("source", "of")
        return rows.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("shard", F.pmod("order", "n_shards"))

    shards = placed(counted).groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size"))
    shards = shards.join(quotas.select("source_no", F.col("quota").alias("source_quota")), "source_no")
    shards = highest_quotients(shards, "shard_size", "source_quota", "shard", ["source_no"])
    start = F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"), F.greatest("shard_size", F.lit(1)))
    shards = shards.select(
        "source_no", "shard", "shard_size", start.alias("begin"),
        (start + F.least(F.col("quota") * block_words, F.col("shard_size") * MOST_PASSES)).alias("end"),
    )
    line = Window.partitionBy("source_no", "shard").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    lined = placed(sized).withColumn("place", F.coalesce(F.sum("size").over(line), F.lit(0))).join(shards, ["source_no", "shard"])

    def passed(upto: str) -> Column:
        """The document's words on the line before ``upto``."""
        length = F.greatest("shard_size", F.lit(1))
        rest = F.least(F.greatest(F.pmod(F.col(upto), length) - F.col("place"), F.lit(0)), "size")
        return F.floor(F.col(upto) / length) * F.col("size") + rest

    return lined.withColumn("taken", (passed("end") - passed("begin")).cast("long")).drop("source_no", "shard", "order", "n_shards")


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix itself: rows like those of ``docs``, repeated or left out as ``plan_mix`` decides.

    Where a block ends inside a document, the row holds only the words taken, joined by one space. Other
    columns are returned unchanged, whatever their names.
    """
    first = F.col("place") + F.col("pass") * F.col("shard_size")
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.col("from") + 1, F.col("to") - F.col("from")), " ")
    parts = (
        plan_mix(set_aside(docs, "doc_id", "text", "source"), block_words, seed)
        .where("taken > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES))))
        .withColumns({"from": F.greatest(F.col("begin") - first, F.lit(0)).cast("int"), "to": F.least(F.col("end") - first, "size").cast("int")})
        .where("from < to")
    )
    whole = (F.col("from") == 0) & (F.col("to") == F.col("size"))
    return put_back(parts.withColumn("text", F.when(whole, F.col("text")).otherwise(cut)), docs.columns, "doc_id", "text", "source")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of the whole corpus takes from every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken")
