"""Repeated passages against a brute-force search on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

from ledgerflow.llm.repeats import remove_repeats, repeats_digest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, window):
    words = [WORD.findall(t or "") for t in texts]
    spans = [[tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in words]
    seen = Counter(s for spans_of in spans for s in spans_of)
    out = []
    for w, own in zip(words, spans, strict=True):
        gone = {j for i, s in enumerate(own) if seen[s] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), [x for j, x in enumerate(w) if j not in gone]))
    return out


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, line = prose(50), prose(12)
    texts = [prose(rng.randint(0, 200)) for _ in range(60)]
    texts += [f"{prose(20)}\n{passage}\t {prose(30)}" for _ in range(20)]
    texts += [f"{passage} {line} {passage}", "a b " * 40, "a " * 37, " x\n" * 11, f"{line} {line} {line} {line}"]
    texts += [texts[3], texts[3], None, "", " \n ", "  \x00 z", prose(3000) + " " + passage]
    return texts


def test_same_as_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_removed string")
    for window in (10, 35):
        rows = {r.doc_id: r for r in remove_repeats(docs, window).collect()}
        assert len(rows) == len(texts)
        for i, (n_words, n_removed, kept) in enumerate(brute_force(texts, window)):
            assert (rows[i].n_words, rows[i].n_removed) == (n_words, n_removed), (window, i, texts[i])
            assert WORD.findall(rows[i].text or "") == kept
            if not n_removed:
                assert rows[i].text == texts[i]


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "one two"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0, 0, 40, 40]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_digest_of_kept_words(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [f"one  two {passage} three", f"{passage}\tfour", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.kept_sha256 for r in repeats_digest(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha256(x).hexdigest() for i, x in enumerate([b"one two three", b"four", b"", b""])}
