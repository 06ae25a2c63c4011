"""Neighbours found against brute force."""

import os

import numpy as np
import pytest

from ledgerflow.llm.neighbours import embedding_neighbours, nearest_neighbours, together


def test_recall_and_exact_scores(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").orderBy("vec_id").toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.array(rows.embedding.tolist(), np.float64)
    lengths = np.linalg.norm(vectors, axis=1)
    found = embedding_neighbours(spark, tables).toPandas().sort_values(["query_id", "rank"])
    hits = total = 0
    for i in np.flatnonzero(ids % 50 == 0):
        cosines = vectors @ vectors[i] / lengths / lengths[i]
        own = found[found.query_id == ids[i]]
        assert list(own["rank"]) == [1, 2, 3, 4, 5] and (np.diff(own.score) <= 0).all() and ids[i] not in set(own.vec_id)
        assert own.score.to_numpy() == pytest.approx(cosines[np.searchsorted(ids, own.vec_id)], abs=1e-12)
        cosines[i] = -2
        hits, total = hits + len(set(ids[np.argsort(-cosines)[:5]]) & set(own.vec_id)), total + 5
    assert hits >= 0.95 * total, hits / total


def test_ties_odd_vectors_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (9, [1.0, 1.0]), (8, [2.0, 2.0]), (7, [1.0, 1.0]), (6, [-1.0, 0.0]), (6, [-1.0, 0.0]), (5, [0.0, 0.0]), (4, None), (3, [1.0, None]), (2, [nan, 1.0]), (1, [inf, 1.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    found = nearest_neighbours(df, df.where("vec_id in (0, 5)")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 7), (0, 2, 8), (0, 3, 9), (0, 4, 6)]
    assert [r.score for r in found] == pytest.approx([0.5**0.5] * 3 + [-1])
    copies = spark.createDataFrame([(i, [0.3, 0.7, 0.1]) for i in range(300)], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in nearest_neighbours(copies, copies.where("vec_id = 2")).orderBy("rank").collect()] == [0, 1, 3, 4, 5]
    assert nearest_neighbours(df.limit(0), df).collect() == [] == nearest_neighbours(df, df.limit(0)).collect()


def test_blocks_of_vectors_are_not_broadcast(spark, capsys):
    blocks = spark.createDataFrame([(0, 1, [bytes(8)])], "place int, bucket long, vectors array<binary>")
    met = together(blocks, blocks.withColumnRenamed("vectors", "queries"))
    assert met.count() == 1
    met.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
