"""The corpus pipeline from documents to token ids, on made-up documents."""

import random

import pytest

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(2000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, copied = prose(60), prose(200)
    texts = {i: prose(120) for i in range(30)}
    texts |= {100: copied, 101: copied, 102: copied + " end", 200: f"{prose(80)} {passage}", 201: f"{passage} {prose(80)}", 300: "buy " * 50, 301: "", 302: None}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        found = docs.collect()
        assert all(r.n_chars == len(r.text) for r in found)
        kept[name] = {r.doc_id: r.text for r in found}
        docs = spark.createDataFrame(found, docs.schema)
    assert set(kept["quality rules"]) == set(range(30)) | {100, 101, 102, 200, 201}
    assert set(kept["near copies"]) == set(range(30)) | {100, 200, 201}
    assert passage.split()[0] not in kept["repeated passages"][200].split()[80:]
    assert all(kept["repeated passages"][i] == texts[i] for i in [*range(30), 100])


def test_other_columns_and_empty_tables(spark, tmp_path):
    """Made-up documents with columns named like those that the stages use themselves."""
    rng = random.Random(2)
    names = ["order", "shard", "end", "size", "place", "t", "row", "chosen", "n_words", "n_removed", "kept", "others", "c0", "a.b"]
    rows = [(i, " ".join(rng.choices([f"w{i}" for i in range(900)], k=90)), "en", f"s{i % 2}", 0, *(f"{n}{i}" for n in names)) for i in range(20)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        kept = found.collect()
        assert len({r.doc_id for r in kept}) > 10
        assert all(r[n] == f"{n}{r.doc_id}" for r in kept for n in names)
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_run(spark, tables_small):
    pytest.importorskip("sentencepiece")
    rows = corpus_pipeline.run(spark, tables_small)
    assert rows.columns == ["doc_id", "source", "lang", "n_tokens", "ids"] and rows.where("n_tokens = 0 or n_tokens != size(ids)").isEmpty()
    assert rows.count() > 300
