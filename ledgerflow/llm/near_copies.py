"""Similarity join of texts on their word n-grams: MinHash bands find pairs, full sets verify them.

Equal texts are folded into one before anything is compared. Texts that share a band hash meet in a
bucket; buckets with the same members are folded too. A bucket larger than ``BLOCK`` is cut into
blocks, and every pair of blocks is verified by a task of its own, so no group of texts has to fit
in one place. Pairs are never written out: a task returns each text's number of links and the
smallest text it is connected with, which is enough for link counts and groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.columns import put_back, set_aside
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.words import Words, mix, word_slices

NGRAM = 5
SIMILARITY = 0.8
#: Share of the pairs at exactly SIMILARITY that meet in some band; above it, nearly all do.
RECALL = 0.9999
MAX_HASHES = 128
#: Texts of one bucket that are compared as a block; two blocks are held in memory at a time.
BLOCK = 1024
_TILE = 1 << 22


def banding(similarity: float, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective choice that meets ``recall`` at ``similarity``."""
    best = None
    for rows in range(1, max_hashes + 1):
        chance = similarity**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall} at {similarity}")
    return best


def ngram_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows and their texts, in text order.

    A text with fewer words, but at least one, has one n-gram: all of it.
    """
    hashes = words.hashes()
    sums, inside = words.windows(hashes, size)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = np.cumsum(counts) - counts
    whole = np.zeros(len(short), np.uint64)
    for step in range(size - 1):
        more = counts[short] > step
        whole[more] = mix(whole[more] * np.uint64(31) + hashes[first[short[more]] + step])
    values = np.concatenate([sums[inside], whole])
    texts = np.concatenate([words.text[: len(sums)][inside], short])
    order = np.argsort(texts, kind="stable")
    return values[order], texts[order]


def band_hashes(values: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band values of the sets that begin at ``starts`` in ``values``: one row per set."""
    rng = np.random.default_rng(11)
    seeds = rng.integers(1, 2**63, (bands * rows, 2), dtype=np.uint64)
    out = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band + 1, np.uint64)
        for flip, factor in seeds[band * rows : (band + 1) * rows]:
            key = mix(key ^ np.minimum.reduceat((values ^ flip) * (factor | np.uint64(1)), starts))
        out[:, band] = key
    return out.view(np.int64)


def linked_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of the sets whose Jaccard similarity is at least ``similarity`` (the diagonal is False)."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.append(True, column[1:] != column[:-1])[: len(column)]) - 1
    common = np.zeros((n, n), np.float32)
    width = max(1, _TILE // n)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        tile = np.zeros((n, min(width, int(column[b - 1]) - low + 1)), np.float32)
        tile[owner[a:b], column[a:b] - low] = 1
        common += tile @ tile.T
    links = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(links, False)
    return links


def _verify(similarity: float):
    def verify(table: pa.Table) -> pa.Table:
        """Links within one block of a bucket, or between two blocks; each pair in its first common band only."""
        ids, copies, side = (table[c].to_numpy() for c in ("t", "copies", "side"))
        links = linked_pairs([np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()], similarity)
        if table["cross"][0].as_py():
            links &= side[:, None] != side[None, :]
        bands = np.frombuffer(b"".join(table["bands"].to_pylist()), np.int64).reshape(len(ids), -1)
        for earlier in bands[:, : table["band"][0].as_py()].T:
            links &= earlier[:, None] != earlier[None, :]
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(links, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        found = links.any(axis=1)
        return pa.table({"t": ids[found], "n_links": (links @ copies)[found], "root": root[found]})

    return verify


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``, with ``t`` and ``root``.

    Two documents are linked when the sets of their ``ngram``-word windows have a Jaccard similarity
    of at least ``similarity``; ``n_links`` counts a document's partners, equal texts included.
    ``class_id`` is the smallest id among the documents that links connect. A text of fewer words is
    one n-gram as a whole. Texts that are null or have no word have no partners: their ``class_id``
    is their own id. Ids may be null or repeat; every row is returned. ``t`` is a 64-bit hash by
    which texts are told apart, ``root`` that of one text of the class (null without words). An
    empty table gives an empty result.
    """
    bands, rows = banding(similarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed: list[bytes | None] = [None] * batch.num_rows
            for first, words in word_slices(batch["text"]):
                values, texts = ngram_sets(words, ngram)
                if len(values):
                    own, starts = np.unique(texts, return_index=True)
                    for i, row in zip(own, band_hashes(values, starts, bands, rows), strict=True):
                        packed[first + i] = row.tobytes()
            yield pa.record_batch([batch["doc_id"], batch["t"], pa.array(packed, pa.binary())], ["doc_id", "t", "bands"])

    def collect_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in word_slices(batch["text"]):
                values, texts = ngram_sets(words, ngram)
                edges = np.searchsorted(texts, np.arange(words.n_texts + 1))
                grams = [np.unique(values[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.record_batch([batch["t"].slice(first, words.n_texts), pa.array(grams, pa.binary())], ["t", "grams"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("t"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    signed = source.mapInArrow(sign, f"doc_id {id_type}, t long, bands binary").checkpoint()
    texts = (
        signed.where("bands is not null")
        .groupBy("t")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    # Each band hash is 8 bytes of the packed signature; hex text of them names a bucket.
    places = texts.select("t", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"), "bands")
    places = places.select("t", "band", F.xxhash64("band", F.expr("substring(bands, band * 8 + 1, 8)")).alias("bucket"))
    buckets = (
        places.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("band").alias("band"), *(F.bit_xor(F.xxhash64("t", F.lit(i))).alias(f"members{i}") for i in (1, 2)))
        .where("n > 1")
        .groupBy("n", "members1", "members2")
        .agg(F.min(F.struct("band", "bucket")).alias("kept"))
        .select("kept.band", "kept.bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    members = places.drop("band").join(buckets, "bucket").checkpoint()
    wanted = members.select("t").distinct().join(texts, "t")
    # One document of each text that has a candidate partner brings its n-grams.
    grams = (
        source.join(wanted.select("t", "first_id"), "t")
        .where(F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("t", "text")
        .dropDuplicates(["t"])
        .mapInArrow(collect_grams, "t long, grams binary")
    )
    mine, other = F.pmod("t", "blocks"), F.col("other")
    tasks = (
        members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("t", "bucket", "band", F.least(mine, other).alias("low"), F.greatest(mine, other).alias("high"), mine.alias("side"), (mine != other).alias("cross"))
    )
    # A block meets the others in tasks of their own, and itself in one more.
    verified = (
        tasks.join(grams.join(texts.select("t", "copies", "bands"), "t"), "t")
        .groupBy("bucket", "low", "high")
        .applyInArrow(_verify(similarity), "t long, n_links long, root long")
        .groupBy("t", "root")
        .agg(F.sum("n_links").alias("n_links"))
        .checkpoint()
    )
    roots = connected_components(verified.where("t != root").select(F.col("root").alias("a"), F.col("t").alias("b")))
    links = verified.groupBy("t").agg(F.sum("n_links").alias("n_links"))
    by_text = (
        texts.select("t", "first_id", "copies")
        .join(links, "t", "left")
        .join(roots.withColumnRenamed("node", "t"), "t", "left")
        .select("t", "first_id", F.coalesce("root", "t").alias("root"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    classes = by_text.groupBy("root").agg(F.min("first_id").alias("class_id"))
    found = by_text.join(classes, "root").select("t", "root", "class_id", "n_links")
    return signed.select("doc_id", "t").join(found, "t", "left").select(
        "doc_id", "t", "root", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM) -> DataFrame:
    """``docs`` with one document of each class of near copies, the one with the smallest id.

    Rows equal in id and text count as one. Texts without words, null included, are no copies and stay.
    Other columns are returned unchanged, whatever their names. An empty table gives an empty result.
    """
    found = near_copies(docs, similarity, ngram).where("root is not null")
    chosen = found.groupBy("root").agg(F.min(F.struct("doc_id", "t")).alias("one")).select("one.*")
    row = F.xxhash64("doc_id", "t")
    marked = set_aside(docs, "doc_id", "text").withColumn("t", F.xxhash64("text")).withColumn("row", row)
    kept = (
        marked.join(chosen.select(row.alias("row"), F.lit(True).alias("chosen")), "row", "left")
        .where(F.col("chosen") | F.col("text").isNull() | ~F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .dropDuplicates(["row"])
    )
    return put_back(kept, docs.columns, "doc_id", "text")


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of partners, over the whole corpus."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "class_id", "n_links")
