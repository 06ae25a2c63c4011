"""Phrases whose words occur together more often than apart, mined as Toivonen proposed.

A phrase can only be frequent if both phrases that are one word shorter, without its last and without
its first word, are. A sample of the documents proposes frequent phrases. One pass over all documents
then counts every phrase whose two shorter phrases were proposed: the proposals themselves and their
negative border, all single words included. The border is large and mostly rare, so it is counted by
hash. If a phrase of the border turns out to be frequent, longer phrases may have been missed; another
pass counts it exactly, with all whose shorter phrases are frequent or not counted yet. Nothing
frequent can lie beyond these. So the sample decides how much is counted when, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import mix, range_hashes, text_bytes
from ledgerflow.session import run_folder, task_count

MOST_WORDS = 4
LEAST_COUNT = 30
#: A phrase is dropped if a longer one that holds it occurs this often for every 100 times.
COVERED_PERCENT = 80
SCALE = 2_000_000
TOP = 2000

#: Share of the documents in the sample, and how often a phrase must occur there to be proposed.
SAMPLE = 0.02
SAMPLE_COUNT = 2
#: Bits of the filter that holds proposed phrases. Phrases that share a bit are counted needlessly, no more.
FILTER_BITS = 1 << 26
#: Bits in one page of Spark's bitmap functions.
PAGE_BITS = 1 << 15
#: Bytes of text whose phrases are counted at a time.
CHUNK_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
BLANKS = np.zeros(256, bool)
BLANKS[[*b" \t"]] = True
NEXT_WORD = np.uint64(0x9E3779B97F4A7C15)

COUNTS = "hash long, lang string, phrase string, n long"


@dataclass
class Phrases:
    """A set of phrases, as bits chosen by their hashes; a few others seem to be in it."""

    bits: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


EVERYTHING = Phrases(np.full(1, 255, np.uint8))


@dataclass
class Chunk:
    """Lower-case words of some text: byte ranges, piece and language of each, and how many may start a phrase."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    n_first: int

    def texts(self, first: np.ndarray, n_words: int) -> pa.Array:
        """The phrases of ``n_words`` words from each word in ``first`` on, joined by single spaces."""
        sizes = self.ends - self.starts + 1
        places = np.cumsum(sizes) - sizes
        inside = np.ones(int(sizes.sum()), bool)
        inside[places + sizes - 1] = False
        joined = np.full(len(inside), 32, np.uint8)
        steps = np.zeros(len(self.data) + 1, np.int8)
        steps[self.starts] += 1
        steps[self.ends] -= 1
        joined[inside] = self.data[np.cumsum(steps[:-1], dtype=np.int8) > 0]
        last = first + n_words - 1
        lengths = places[last] + sizes[last] - 1 - places[first]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        taken = joined[np.repeat(places[first] - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)).cast(pa.string())


def chunks(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[Chunk]:
    """The words of consecutive texts, about ``size`` bytes at a time; each word starts phrases in one chunk only."""
    begin = int(offsets[0])
    while begin < offsets[-1]:
        end, more = min(begin + size, int(offsets[-1])), size
        while True:
            part = LOWER[data[begin:end]]
            first, last = np.searchsorted(offsets, [begin, end], "right")
            edges = offsets[first - 1 : last] - begin
            inside = np.zeros(len(part) + 2, bool)
            inside[1:-1] = ~(BREAKS | BLANKS)[part]
            edge = np.zeros(len(part) + 1, bool)
            edge[edges[edges >= 0]] = True
            starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
            ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
            if end == offsets[-1] or len(starts) > MOST_WORDS:
                break
            more *= 2
            end = min(begin + more, int(offsets[-1]))
        text = np.searchsorted(edges, starts, "right")
        piece = np.searchsorted(np.flatnonzero(BREAKS[part]), starts) + text
        n_first = len(starts) if end == offsets[-1] else len(starts) - MOST_WORDS
        yield Chunk(part, starts, ends, piece, first - 2 + text, n_first)
        begin = end if end == offsets[-1] else begin + int(starts[n_first])


def word_hashes(chunk: Chunk, langs: np.ndarray) -> np.ndarray:
    """One hash for each word and language."""
    return longer(langs[chunk.lang], range_hashes(chunk.data, chunk.starts, chunk.ends))


def longer(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word; the empty phrase has its language's hash."""
    return mix(hashes * NEXT_WORD + word)


def lang_hashes(langs: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(langs)
    return range_hashes(data, offsets[:-1], offsets[1:]) if len(langs) else np.empty(0, np.uint64)


def count_chunk(
    chunk: Chunk, langs: np.ndarray, proposed: Phrases, frequent: Phrases | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct phrases of one pass, by length: number of words, hashes, a word where each starts, counts, exactness.

    The first pass (``frequent`` is None) counts the phrases whose shorter phrases are ``proposed``, and exactly those
    that are proposed themselves. The second counts exactly what the first didn't, if it and its shorter phrases are
    ``frequent`` or were left out.
    """
    words = word_hashes(chunk, langs)
    hashes, ids = np.unique(words, return_inverse=True)
    at = np.arange(len(words))
    counted = np.ones(len(words), bool)
    for n_words in range(1, MOST_WORDS + 1):
        where = np.empty(len(hashes), np.int64)
        where[ids] = at
        counts = np.bincount(ids[at < chunk.n_first], minlength=len(hashes))
        exact = counted[where] & proposed.has(hashes)
        going = exact if frequent is None else frequent.has(hashes) | ~counted[where]
        new = counts > 0 if frequent is None else (counts > 0) & going & ~exact
        yield n_words, hashes[new], where[new], counts[new], exact[new] if frequent is None else np.ones(new.sum(), bool)
        if n_words == MOST_WORDS:
            return
        id_at = np.zeros(len(words) + 1, np.uint64)
        id_at[at] = ids
        going_at, exact_at = np.zeros(len(words) + 1, bool), np.zeros(len(words) + 1, bool)
        going_at[at], exact_at[at] = going[ids], exact[ids]
        at = at[going_at[at] & going_at[at + 1]]
        at = at[at + n_words < len(words)]
        at = at[chunk.piece[at] == chunk.piece[at + n_words]]
        counted = np.zeros(len(words), bool)
        counted[at] = exact_at[at] & exact_at[at + 1]
        pairs, ids = np.unique(id_at[at] << np.uint64(32) | id_at[at + 1], return_inverse=True)
        where = np.empty(len(pairs), np.int64)
        where[ids] = at
        hashes = longer(hashes[id_at[where].astype(np.int64)], words[where + n_words])


def counter(proposed: Phrases, frequent: Phrases | None, with_texts: bool = True) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the phrases of one pass in each task's texts; language and phrase are null where counted by hash only.

    The empty phrase, counted in the first pass, stands for all words.
    """
    def rows(hashes: np.ndarray, langs: pa.Array, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "lang": langs, "phrase": phrases, "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"]
            hashes = lang_hashes(langs)
            data, offsets = text_bytes(batch["text"])
            for chunk in chunks(data, offsets, CHUNK_BYTES):
                if frequent is None and with_texts and chunk.n_first:
                    texts, n = np.unique(chunk.lang[: chunk.n_first], return_counts=True)
                    yield rows(np.zeros(len(texts), np.uint64), langs.take(pa.array(texts)), pa.array([""] * len(texts)), n)
                for n_words, found, where, n, exact in count_chunk(chunk, hashes, proposed, frequent):
                    exact &= with_texts
                    if exact.any():
                        first = where[exact]
                        yield rows(found[exact], langs.take(pa.array(chunk.lang[first])), chunk.texts(first, n_words), n[exact])
                    if not exact.all():
                        nothing = pa.nulls(int((~exact).sum()), pa.string())
                        yield rows(found[~exact], nothing, nothing, n[~exact])

    return count


def gather(phrases: DataFrame) -> Phrases:
    """The set of the phrases with the given hashes; the driver receives its pages, FILTER_BITS in all at most."""
    bit = phrases.select((F.col("hash").bitwiseAND(FILTER_BITS - 1) + 1).alias("bit"))
    pages = bit.groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in pages.toLocalIterator():
        start = (row["page"] - 1) * PAGE_BITS // 8
        found[start : start + PAGE_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return Phrases(found)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, sample: float = SAMPLE) -> DataFrame:
    """``lang``, ``phrase`` and exact count ``n`` of all phrases of up to four words with ``n >= least``.

    The empty phrase of a language has the number of all its words.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def count(rows: DataFrame, at_least: int, *what: Phrases | bool | None) -> DataFrame:
        counts = rows.mapInArrow(counter(*what), COUNTS).groupBy("hash", "lang", "phrase").agg(F.sum("n").alias("n"))
        return counts.where((F.col("n") >= at_least) | (F.col("phrase") == ""))

    proposed = gather(count(texts.sample(sample, 1), SAMPLE_COUNT, EVERYTHING, None, False))
    count(texts, least, proposed, None).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    exact = first.where("phrase IS NOT NULL").select("lang", "phrase", "n")
    if first.where("phrase IS NULL").isEmpty():
        return exact
    count(texts, least, proposed, gather(first)).write.parquet(f"{folder}/second")
    return exact.unionByName(spark.read.parquet(f"{folder}/second").select("lang", "phrase", "n"))


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of two to four words per language whose words belong together most.

    ``docs`` has ``text`` and ``lang``; a null text is empty and a null language is ``und``. Letters A-Z count as lower
    case and phrases don't cross punctuation or line ends. A phrase found ``a`` times (``least`` or more) is cut in two
    where ``SCALE * a / (l + r)`` is lowest, ``l`` and ``r`` being the counts of its parts; ties go to the first cut.
    That is its ``score``, rounded down. Phrases that mostly occur inside one longer phrase are left out. ``rank`` follows
    the score, then ``a``, then the phrase's bytes. ``n`` counts all words of the language. Repeated rows count each time;
    an empty table gives an empty result.
    """
    counts = frequent_phrases(docs, least, sample)
    words = F.split("phrase", " ")
    known = counts.where("phrase <> ''").withColumn("words", words)
    candidates = known.where(F.size("words") > 1).withColumnRenamed("n", "a")

    def part(name: str, count: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    def sub(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", sub(F.lit(1), F.col("k")).alias("left"), sub(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    score = F.expr(f"CAST(a AS DECIMAL(20, 0)) * {SCALE} DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (
        cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: sub(start, length)),
    )))
    around = candidates.where(F.size("words") > 2).select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * COVERED_PERCENT, F.lit(True)))
    best = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(task_count(counts, 64 << 20)))
    first = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("place") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet").select("lang", "text"))
