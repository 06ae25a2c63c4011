"""Source mixing: targets, quotas and what each document gives, on small made-up documents."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import mixing


def seats_by_hand(votes, seats):
    won = Counter()
    for _ in range(seats if any(votes.values()) else 0):
        won[min(votes, key=lambda p: (-votes[p] / (won[p] + 0.5), p))] += 1
    return won


def test_highest_quotients(spark):
    rng = random.Random(2)
    rows, expected = [], {}
    for group, n, seats in ((1, 5, 17), (2, 40, 3), (3, 1, 9), (4, 30, 1000), (5, 3, 4)):
        votes = {p: 0 if group == 5 else rng.choice([1, 3, 50, 50, 700, 9000]) for p in range(n)}
        rows += [(group, p, float(v), seats) for p, v in votes.items()]
        won = seats_by_hand(votes, seats)
        expected |= {(group, p): won[p] for p in votes}
    parties = spark.createDataFrame(rows, "g int, p int, votes double, seats long")
    found = mixing.highest_quotients(parties, "votes", "seats", "p", ["g"]).collect()
    assert {(r.g, r.p): r.quota for r in found} == expected


def targets_by_hand(sizes):
    """Raise the level until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    targets, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * sizes[s]}
        if not over:
            return targets | {s: level * weights[s] for s in free}
        targets |= {s: 3.0 * sizes[s] for s in over}
        left, free = left - sum(3 * sizes[s] for s in over), free - over
    return targets


@pytest.mark.parametrize("shard_docs", [mixing.SHARD_DOCS, 7])
def test_targets_and_taken_words(spark, monkeypatch, shard_docs):
    monkeypatch.setattr(mixing, "SHARD_DOCS", shard_docs)
    rng = random.Random(4)
    counts = {"big": 300, "b": 10, "Z": 60, "é": 4, None: 30, "empty": 2}
    docs = [(s, "" if s == "empty" else " w" * rng.randint(0, 90)) for s, n in counts.items() for _ in range(n)] + [("b", None)]
    docs = [(i, t, s, "x") for i, (s, t) in enumerate(docs)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, taken string")
    rows = mixing.plan_mix(df.drop("taken")).collect()
    assert len(rows) == len(docs)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == len((r.text or "").split()) and 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(targets_by_hand(sizes))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= mixing.BLOCK_WORDS * 3
    mixed = mixing.mix_documents(df)
    assert mixed.columns == df.columns
    given = Counter()
    for r in mixed.collect():
        given[r.doc_id] += len(r.text.split())
    assert given == Counter({r.doc_id: r.taken for r in rows if r.taken})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.plan_mix(docs).collect() == [] and mixing.mix_documents(docs).collect() == []
