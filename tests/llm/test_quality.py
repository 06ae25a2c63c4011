"""Document statistics against plain counting, and the trees on held-out documents."""

import os
import re
from collections import Counter

import numpy as np

from ledgerflow.llm.boosting import fit_trees
from ledgerflow.llm.quality import FEATURES, fit_quality, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    spans = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(spans)
    repeats = {j for i, s in enumerate(spans) if seen[s] > 1 for j in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(repeats) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeats), failed


def test_statistics_same_as_plain_counting(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet").select("doc_id", "text")
    odd = [None, "", " \n\n ", "a b c d e f a b c d e", "x\nx\n x\nx\r\nx", "é# ü\x00 *|* \n\n é# ü\x00 *|* ", "same\n" * 30, "\x0bé"]
    docs = docs.union(spark.createDataFrame([(-i - 1, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    trees = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    for r in judge_quality(docs, trees).collect():
        expected = plain_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected, r.doc_id
        assert r.kept is not r.base_failed
    assert judge_quality(docs.limit(0), trees).collect() == []


def test_accuracy_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judged = judge_quality(docs, fit_quality(docs, labels.where("doc_id % 2 = 0"))).join(labels.where("doc_id % 2 = 1"), "doc_id")
    # The fixed rules also reject good documents of a few words; the trees judge the others.
    counts = {(r.quality, r.kept): r["count"] for r in judged.where("not base_failed").groupBy("quality", "kept").count().collect()}
    good, bad = (counts.get((q, True), 0) + counts.get((q, False), 0) for q in (1, 0))
    assert counts[1, True] >= 0.98 * good and counts[0, False] >= 0.95 * bad, counts


def test_score_follows_the_given_direction():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 2))
    labels = (rows[:, 0] + 0.4 * np.sin(9 * rows[:, 0]) + 0.3 * rows[:, 1] + 0.2 * rng.normal(size=3000) > 0.7).astype(float)
    trees = fit_trees(rows, labels, np.array([1, 0]))
    line = np.linspace(0, 1, 300)
    for other in (0.1, 0.5, 0.9):
        assert (np.diff(trees.score(np.column_stack([line, np.full(300, other)]))) >= -1e-12).all()
    assert ((trees.score(rows) > 0) == labels).mean() > 0.8
    assert len(FEATURES) == 11
