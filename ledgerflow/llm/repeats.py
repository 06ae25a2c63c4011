"""Substring deduplication: cut every long word sequence that occurs elsewhere in the corpus.

Every window of ``WINDOW`` consecutive words gets a Rabin-Karp hash; windows that occur at two or
more places are merged into maximal intervals, which are removed. Texts are dealt into blocks by
content. Each block sends its distinct hashes to the task that counts that range of hashes and gets
back those that occur twice or more, so a passage that a third of all texts share costs one value
per block, and no task holds more than a share of the hashes.

To keep the shuffle small, a first count of the same kind looks at one anchor per window, the
smallest hash among its ``ANCHOR``-word groups. Equal windows have equal anchors, so a window whose
anchor occurs at one place only can't be repeated, and its hash need not travel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import Words, mix, word_slices
from ledgerflow.session import estimated_bytes

WINDOW = 35
ANCHOR = 8
#: Blocks of texts for each range of hashes; a block's texts are held in memory together.
BLOCKS_PER_RANGE = 2
#: Bytes of stored texts for each range of hashes at most, which bounds blocks and counting tasks.
BYTES_PER_RANGE = 128 << 20

_COUNTS = "block long, part int, once binary, twice binary"
_FOUND = "block long, found binary"
_INDEX_BITS = np.uint64(24)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def _anchors(words: Words, hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor hash, and the word at which it starts (the first, among equal ones).

    Smallest hashes crowd near zero, so they are mixed again to fill the ranges of hashes evenly.
    """
    groups, _ = words.windows(hashes, anchor)
    n = len(groups) - (window - anchor)
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    places = np.empty(n, np.int64)
    mask, step = np.uint64((1 << int(_INDEX_BITS)) - 1), 1 << 22
    for first in range(0, n, step):
        last = min(n, first + step)
        part = groups[first : last + window - anchor]
        keyed = (part & ~mask) | np.arange(len(part), dtype=np.uint64)
        places[first:last] = (_sliding_min(keyed, window - anchor + 1) & mask).astype(np.int64) + first
    return mix(groups[places]), places


def _deal(block: int, values: list[np.ndarray], parts: int) -> pa.Table:
    """Rows for the counting tasks: the block's values by hash range, single and repeated apart."""
    values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *values]), return_counts=True)
    edges = np.searchsorted(values, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64))
    rows = [
        (block, i, v[c == 1].tobytes(), v[c > 1].tobytes())
        for i, (v, c) in enumerate(zip(np.split(values, edges), np.split(counts, edges), strict=True))
        if len(v)
    ]
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    types = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["block", "part", "once", "twice"])


def _read(packed: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in packed.to_pylist()]


def _count(table: pa.Table) -> pa.Table:
    """Of one range of hashes: for each block, those of its values that occur twice or more."""
    once, twice = _read(table["once"]), _read(table["twice"])
    values, counts = np.unique(np.concatenate([*once, *twice, *twice]), return_counts=True)
    repeated = values[counts > 1]
    found = [np.concatenate([a[np.isin(a, repeated, assume_unique=True)], b]).tobytes() for a, b in zip(once, twice, strict=True)]
    return pa.table([table["block"], pa.array(found, pa.binary())], ["block", "found"]).filter(pa.array([bool(x) for x in found]))


def _found(table: pa.Table) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.uint64), *_read(table["found"])]))


def _within(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``found``."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def _cut(words: Words, covered: np.ndarray) -> list[bytes | None]:
    """Each text without its covered words and the white space after them; None where unchanged."""
    touched = np.bincount(words.text[covered], minlength=words.n_texts) > 0
    out: list[bytes | None] = [None] * words.n_texts
    first = np.searchsorted(words.text, np.arange(words.n_texts + 1))
    for i in np.flatnonzero(touched):
        a, b, lo, hi = first[i], first[i + 1], words.offsets[i], words.offsets[i + 1]
        gone = np.diff(covered[a:b].astype(np.int8), prepend=0, append=0)
        stops = np.append(words.starts[a:b], hi)
        kept, at = [], lo
        for x, y in zip(np.flatnonzero(gone == 1), np.flatnonzero(gone == -1), strict=True):
            kept.append(words.data[at : stops[x]].tobytes())
            at = stops[y]
        out[i] = b"".join([*kept, words.data[at:hi].tobytes()])
    return out


def remove_repeats(docs: DataFrame, window: int = WINDOW, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Cut from every text the words covered by a window of ``window`` words that also starts elsewhere.

    Elsewhere means any other place in any text, the same text included, so every copy of a repeated
    passage goes. Windows are judged on the input, not on what is left. The result has the columns
    of ``docs`` and ``n_words``, ``n_removed`` (long): the words of the text and those cut; columns
    of these names are replaced. Texts without repeats stay as they are, white space included;
    where words are cut, the white space after them goes too. A null text has no words and stays
    null; a text shorter than the window stays whole; repeated rows are copies of each other and
    lose all their windows. An empty table gives an empty result.
    """
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (estimated_bytes(docs) or 0) // BYTES_PER_RANGE)
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    columns = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]
    at = f"c{kept.index(text)}"
    block = F.pmod(F.xxhash64(f"`{id_column}`", f"`{text}`"), F.lit(BLOCKS_PER_RANGE * ranges))
    blocks = docs.select(block.alias("block"), *columns)
    by_block = blocks.groupBy("block")

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        values = []
        for _, words in word_slices(table[at]):
            found, places = _anchors(words, words.hashes(), window, ANCHOR)
            inside = words.text[: len(found)] == words.text[window - 1 :]
            places = places[inside]
            fresh = np.append(True, places[1:] != places[:-1])[: len(places)]
            values.append(found[inside][fresh])
        return _deal(key[0].as_py(), values, ranges)

    def windows(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        values, anchors_found = [], _found(shared)
        for _, words in word_slices(table[at]) if len(anchors_found) else ():
            hashes = words.hashes()
            found, _ = _anchors(words, hashes, window, ANCHOR)
            sums, inside = words.windows(hashes, window)
            values.append(sums[inside & _within(found, anchors_found)])
        return _deal(key[0].as_py(), values, ranges)

    def cut(table: pa.Table, shared: pa.Table) -> pa.Table:
        repeated, total, removed, texts = _found(shared), [], [], []
        for _, words in word_slices(table[at]):
            covered = np.zeros(len(words.starts) + 1, np.int32)
            if len(repeated):
                sums, inside = words.windows(words.hashes(), window)
                hits = np.flatnonzero(inside & _within(sums, repeated))
                covered[hits] += 1
                covered[hits + window] -= 1
            covered = np.cumsum(covered)[:-1] > 0
            total.append(words.counts())
            removed.append(np.bincount(words.text[covered], minlength=words.n_texts))
            texts += _cut(words, covered)
        changed = pa.array([x is not None for x in texts], pa.bool_())
        new = pa.array(texts, pa.binary()).cast(pa.string())
        old = table[at].combine_chunks()
        table = table.set_column(table.column_names.index(at), at, pa.compute.if_else(changed, new, old) if len(texts) else old)
        for name, numbers in (("n_words", total), ("n_removed", removed)):
            table = table.append_column(name, pa.array(np.concatenate([np.empty(0, np.int64), *numbers]).astype(np.int64)))
        return table.drop_columns(["block"])

    shared_anchors = by_block.applyInArrow(anchors, _COUNTS).groupBy("part").applyInArrow(_count, _FOUND)
    shared_windows = by_block.cogroup(shared_anchors.groupBy("block")).applyInArrow(windows, _COUNTS).groupBy("part").applyInArrow(_count, _FOUND)
    schema = blocks.drop("block").schema.add("n_words", "long").add("n_removed", "long")
    out = by_block.cogroup(shared_windows.groupBy("block")).applyInArrow(cut, schema)
    return out.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), "n_words", "n_removed")


def repeats_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the whole corpus: words, words removed as repeats, and a digest of the rest.

    The digest is the SHA-256, in lowercase hex, of the kept words joined by one space.
    """
    cut = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    joined = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(joined).cast("binary"), 256).alias("kept_sha256"))
