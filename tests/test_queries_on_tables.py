"""Queries without reference SQL, checked on real tables against brute force or their laws."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import cells, topics


def test_row_maps_equal_latest_cells(spark, tables_small):
    maps = {r["row_key"]: r["cells"] for r in cells.cells_to_row_maps(spark, tables_small).collect()}
    brute = {}
    for r in cells.latest(spark, tables_small).collect():
        brute.setdefault(r["row_key"], {})[f"{r['family']}:{r['qualifier']}"] = r["value"]
    assert maps == brute


def test_topic_jobs_follow_their_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    dist = topics.topic_train_job(spark, tables).collect()
    with_tokens = topics.posts(spark, tables).where(
        F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda t: t != "")) > 0)
    assert sorted(r["doc_id"] for r in dist) == sorted(r["doc_id"] for r in with_tokens.collect())
    for r in dist:
        assert len(r["topic_dist"]) == 10 and min(r["topic_dist"]) >= 0
        assert sum(r["topic_dist"]) == pytest.approx(1.0, abs=1e-6)
    terms = topics.topic_top_terms(spark, tables).collect()
    assert sorted({r["topic"] for r in terms}) == list(range(10))
    for t in range(10):
        rows = sorted((r for r in terms if r["topic"] == t), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        weights = [r["weight"] for r in rows]
        assert weights == sorted(weights, reverse=True) and all(0 <= w <= 1 for w in weights)
    theta = topics.topic_infer_job(spark, tables).collect()
    assert theta and all(sum(r["theta"]) == pytest.approx(1.0, abs=1e-6) for r in theta)
    split = topics.infer_text_split(spark, tables)
    joined = split.groupBy("req_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list(
        F.struct("position", "text"))), lambda s: s["text"]), "@#@").alias("payload"))
    original = topics.read_table(spark, tables, "infer_requests").select("req_id", "payload")
    assert joined.exceptAll(original).count() == 0 and original.exceptAll(joined).count() == 0
