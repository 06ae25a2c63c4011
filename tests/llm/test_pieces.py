"""Encoding against the SentencePiece library, whole and in small chunks, and the way back to text."""

import math
import os
import random

import pytest
import sentencepiece

from ledgerflow.llm import pieces


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    """The library's own best-score search on the same pieces and scores."""
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as f:
        proto.ParseFromString(f.read())
    for piece in proto.pieces:
        if piece.type == piece.NORMAL:
            piece.score = vocabulary.pieces[piece.piece][1]
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())


def made_up_texts(tables_small, spark):
    rng = random.Random(1)
    texts = [r.text for r in spark.read.parquet(f"{tables_small}/documents.parquet").limit(60).collect()]
    texts += [None, "", " ", "  two  spaces ", "\n\tx\n", "emoji \U0001f389 and \x00", "a" * 300, "internationalization" * 9, "中文字" * 20, " " * 90]
    texts += ["".join(rng.choices("abé  the\n", k=200)) for _ in range(20)]
    return texts + [texts[0], texts[0]]


@pytest.mark.parametrize("chunk", [pieces.CHUNK, 40])
def test_same_as_library(spark, tables_small, vocabulary, library, monkeypatch, chunk):
    monkeypatch.setattr(pieces, "CHUNK", chunk)
    texts = made_up_texts(tables_small, spark)
    docs = spark.createDataFrame([(i if i < len(texts) - 2 else -1, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = pieces.decode(pieces.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    scores = dict(vocabulary.pieces.values())
    total = lambda ids: math.fsum(scores.get(i, 0) for i in ids)
    for r in rows:
        assert r.decoded == r.text
        if r.text is None:
            assert r.ids is None
        else:
            expected = library.encode(r.text)
            assert r.ids == expected or total(r.ids) == pytest.approx(total(expected), abs=1e-3), r.text


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode(pieces.encode(docs, vocabulary), vocabulary).collect() == []


def test_decode_odd_ids(spark, vocabulary):
    letter = vocabulary.pieces["a"][0]
    rows = [(1, [letter, -5, 10**6, None, letter]), (2, [vocabulary.bytes_from + 0xE2, letter]), (3, []), (4, None)]
    found = pieces.decode(spark.createDataFrame(rows, "doc_id int, ids array<int>"), vocabulary).collect()
    assert {r.doc_id: r.decoded for r in found} == {1: "aa", 2: "\ufffda", 3: "", 4: None}
