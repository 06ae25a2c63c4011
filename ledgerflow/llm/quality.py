"""Quality rules: fixed limits on document statistics, then boosted trees fitted to labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.boosting import Trees, fit_trees
from ledgerflow.llm.words import Words, mix, range_hashes, word_slices

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
#: Labelled documents that the trees are fitted to at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Features of the trees, and how the quality may move as they grow: -1 is down only.
FEATURES = {
    "log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_lines": -1, "repeats": -1,
    "bars_per_word": -1, "shouts_per_word": -1, "capitals": 0, "digits": 0, "words_per_line": 0, "distinct_words": 0,
}


def _marked(values: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values.encode())] = True
    return table


_CLASSES = {name: _marked(chars) for name, chars in {
    "symbols": SYMBOLS, "bars": "|", "shouts": "!", "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "lines": "\n"}.items()}
_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _seen_before(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes that belong to texts: is it equal to an earlier one of its text; does its text hold it twice."""
    keys = mix(hashes ^ (texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return later, twice


def statistics(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The columns COUNTS (integers) and FEATURES (floats) of every text."""
    n, data, offsets = words.n_texts, words.data, words.offsets
    counts = words.counts()

    def per_text(table: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(table[data]))[offsets])

    characters = np.append(0, np.cumsum(_CHARACTER[data]))
    word_chars = np.bincount(words.text, characters[words.ends] - characters[words.starts], n).astype(np.int64)
    marks = {name: per_text(table) for name, table in _CLASSES.items()}

    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[np.flatnonzero(data == 10) + 1] = True
    line_starts = np.flatnonzero(cut)
    held = np.unique(np.searchsorted(line_starts, words.starts, "right") - 1)
    starts, ends = line_starts[held], np.append(line_starts, len(data))[held + 1]
    ends = ends - (data[ends - 1] == 10)
    line_text = np.searchsorted(offsets, starts, "right") - 1
    later, _ = _seen_before(line_text, range_hashes(data, starts, ends))
    dup_lines, n_lines = np.bincount(line_text[later], minlength=n), np.bincount(line_text, minlength=n)

    hashes = words.hashes()
    sums, inside = words.windows(hashes, REPEAT_WINDOW)
    found = np.flatnonzero(inside)
    _, twice = _seen_before(words.text[found], sums[found])
    covered = np.zeros(len(hashes) + 1, np.int64)
    covered[found[twice]] += 1
    covered[found[twice] + REPEAT_WINDOW] -= 1
    repeated = np.bincount(words.text[np.cumsum(covered)[:-1] > 0], minlength=n)
    again, _ = _seen_before(words.text, hashes)

    each, line = np.maximum(counts, 1), np.maximum(n_lines, 1)
    features = (
        np.log1p(counts), word_chars / each, marks["symbols"] / each, dup_lines / line, repeated / each, marks["bars"] / each,
        marks["shouts"] / each, marks["capitals"] / np.maximum(word_chars, 1), marks["digits"] / each, counts / line,
        1 - np.bincount(words.text[again], minlength=n) / each,
    )
    return np.column_stack([counts, word_chars, marks["symbols"], dup_lines, repeated]).astype(np.int64), np.column_stack(features).astype(np.float64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words in word_slices(batch["text"]):
            packed = [row.tobytes() for row in statistics(words)[1]]
            yield pa.record_batch([batch["quality"].slice(first, words.n_texts), pa.array(packed, pa.binary())], ["quality", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees that tell good documents (``quality`` 1) from bad ones (0), from a bounded sample of labels.

    At most ``sample_rows`` labels, and as many documents, are used; labels or ids that are null
    don't count. Without any label the trees call every document good.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    )
    # The broadcast side has at most sample_rows short rows.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(_features, "quality int, features binary")
    sample = known.orderBy(F.xxhash64("features"), "features", "quality").limit(sample_rows).toArrow()
    rows = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float64).reshape(-1, len(FEATURES))
    good = (sample["quality"].to_numpy() > 0).astype(np.float64)
    return fit_trees(rows, good if len(good) else np.ones(0), np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """Add the statistics COUNTS (long), ``base_failed`` and ``kept`` (boolean) to every document.

    A document fails the base rules with under 10 words, or when over 20 % of its words lie in
    5-word sequences that its text holds more than once. One that passes is kept if the trees think
    it more likely good than bad. A null text has no words. Columns of the new names are replaced.
    An empty table gives an empty result.
    """
    added = [*COUNTS, "base_failed", "kept"]
    kept = [c for c in docs.columns if c not in added]
    columns = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)))
    at = f"c{kept.index(text)}"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in word_slices(batch[at]):
                counts, features = statistics(words)
                failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
                good = ~failed & (trees.score(features) > 0)
                rows = batch.slice(first, words.n_texts)
                yield pa.record_batch([*rows.columns, *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(good)], [*rows.schema.names, *added])

    schema = StructType(list(columns.schema))
    for name in added:
        schema.add(name, "long" if name in COUNTS else "boolean")
    return columns.mapInArrow(judge, schema).select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), *added)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document of the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs, fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))).drop("text")
