"""Counts after edits against encoding the edited text again."""

import os
import random

import pytest

from ledgerflow.llm import token_counts as counts


@pytest.fixture(scope="module")
def encoding():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return counts.load_encoding()


def test_random_edits(encoding, monkeypatch):
    monkeypatch.setattr(counts, "LEAF_CHARS", 8)
    rng = random.Random(12)
    piece = lambda n: "".join(rng.choices(["word", " ", " ", "é", "12", "'ll", ".", "\n", "  ", "　", "中", "a"], k=n))
    for _ in range(300):
        text = piece(rng.randint(0, 80))
        tree = counts.CountTree.of(encoding, text)
        for _ in range(8):
            start = rng.randint(-2, len(text) + 2)
            end, insert = start + rng.choice([0, 1, 5, 40]), piece(rng.choice([0, 0, 1, 3, 20]))
            low = min(max(start, 0), len(text))
            expected = text[:low] + insert + text[max(end, low) :]
            text = tree.edit(text, start, end, insert)
            assert text == expected and tree.total == len(encoding.encode_ordinary(text)) and tree.chars[1] == len(text)


def test_tables(spark, encoding):
    change = "array<struct<start:int,end:int,insert:string>>"
    rows = [(1, "one two three", [(0, 3, "four"), (100, 200, None)], "x"), (2, None, [(0, 1, "a")], "x"), (3, "", [(0, 0, "new text")], "x"), (3, "same", None, "x")]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {change}, n_tokens string")
    counted = counts.count_tokens(docs, encoding)
    edited = counts.apply_edits(counted, encoding)
    assert edited.columns == counted.columns
    assert sorted((r.doc_id, r.text, r.n_tokens) for r in edited.where("text is not null").collect()) == [(1, "four two three", 3), (3, "new text", 2), (3, "same", 1)]
    assert edited.where("text is null").first().n_tokens == 0
    assert counts.apply_edits(counts.count_tokens(docs.limit(0), encoding), encoding).collect() == []
