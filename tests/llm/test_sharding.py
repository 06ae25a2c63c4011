"""Uniform shuffles into shards: exact sizes and even chances, on made-up rows."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import sharding


@pytest.mark.parametrize("places, others, rows", [(30, 70, 20), (5, 3, 6), (0, 9, 4), (4, 0, 3), (6, 6, 0), (2, 2, 4)])
def test_hypergeometric_counts(spark, places, others, rows):
    n = 20_000
    chance = sharding.uniform(3, F.col("id"))
    drawn = spark.range(n).select(sharding.hypergeometric(F.lit(places), F.lit(others), F.lit(rows), chance).alias("k"))
    found = dict(drawn.groupBy("k").count().collect())
    for k in range(rows + 1):
        expected = math.comb(places, k) * math.comb(others, rows - k) / math.comb(places + others, rows)
        assert abs(found.pop(k, 0) / n - expected) < 0.015
    assert not found


@pytest.mark.parametrize("fanout", [2, 64])
def test_communication_matrix(spark, monkeypatch, fanout):
    monkeypatch.setattr(sharding, "FANOUT", fanout)
    sizes = {0: 1000, 1: 1, 2: 77, 5: 5000, 9: 3}
    places = [2027, 2027, 2027, 0]
    rows = sharding.communication_matrix(spark.createDataFrame(list(sizes.items()), "block long, rows long"), places).collect()
    assert {r.block: sum(r.counts) for r in rows} == sizes
    assert [sum(c) for c in zip(*(r.counts for r in rows))] == places
    assert all(c >= 0 for r in rows for c in r.counts)


@pytest.mark.parametrize("n, n_shards, block_bits", [(1003, 8, 16), (1003, 8, 4), (5, 8, 16), (0, 3, 16), (40, 1, 3)])
def test_exact_sizes(spark, monkeypatch, n, n_shards, block_bits):
    monkeypatch.setattr(sharding, "BLOCK_BITS", block_bits)
    # Repeated rows, nulls and columns with the names that the shuffle uses itself.
    rows = [(i // 3 or None, "same", i) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, block string, shard long").repartition(3)
    shuffled = sharding.shuffle_into_shards(df, n_shards)
    assert shuffled.columns == ["id", "block", "shard", "slot"]
    found = shuffled.collect()
    assert Counter((r.id, r.block) for r in found) == Counter(r[:2] for r in rows)
    sizes = Counter(r.shard for r in found)
    assert [sizes[s] for s in range(n_shards)] == [n // n_shards + (s < n % n_shards) for s in range(n_shards)]
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s in sizes for i in range(sizes[s])}


def test_every_place_is_as_likely(spark):
    """Rows that were neighbours land in the same shard as often as chance has it, and slots don't follow the input."""
    n = 8000
    found = {r.id: (r.shard, r.slot) for r in sharding.shuffle_into_shards(spark.range(n)).collect()}
    together = sum(found[i][0] == found[i + 1][0] for i in range(n - 1)) / n
    assert abs(together - 1 / 8) < 0.02
    assert abs(sum(found[i][1] for i in range(n // 2)) / (n // 2) - 499.5) < 20
