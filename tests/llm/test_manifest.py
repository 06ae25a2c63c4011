"""Merkle manifests against a recursive tree, on made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_by_hand(nodes):
    """Root, and for each leaf its siblings before and after it on every level."""
    paths, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for first in range(0, len(nodes), 8):
            run = nodes[first : first + 8]
            for place in range(len(run)):
                for leaf in held[first + place]:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1 :])))
            parents.append(digest("".join(run)))
            above.append(sum(held[first : first + 8], []))
        nodes, held = parents, above
    return nodes[0], paths


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 63, 64, 65, 513])
def test_log_positions(n):
    leaves = [digest(str(i)) for i in range(n)]
    top = manifest.height(n)
    log = manifest.append_log([bytes.fromhex(d) for d in leaves], top)
    root, paths = tree_by_hand(leaves)
    assert log[-32:].hex() == root
    assert [manifest.siblings(log.hex(), i, n, top) for i in range(n)] == paths


def checked_by_hand(rows, changed):
    """All columns by id, from ids and groups; ``changed`` ids are claimed wrongly."""
    groups = {}
    for row_id, group in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(group, []).append(row_id)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree_by_hand([digest(str(i)) for i in groups[g]]) for g in names}
    root, tops = tree_by_hand([trees[g][0] for g in names])
    found = []
    for group, above in zip(names, tops):
        for row_id, path in zip(groups[group], trees[group][1]):
            siblings, folded = path + above, digest("other" if row_id in changed else str(row_id))
            for before, after in siblings:
                folded = digest(before + folded + after)
            proof = digest("".join(b + a for b, a in siblings))
            found.append((row_id, digest(str(row_id)), trees[group][0], root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_proofs(spark, levels):
    groups = {"b": 300, "a": 65, None: 8, "": 1, "é": 9, "Z": 2} | {f"g{i}": 1 for i in range(8)}
    rows = [(7 * i % 10007 + 20000 * g, name) for g, (name, n) in enumerate(groups.items()) for i in range(n)]
    rows += [(3, "b")] * 20 + [(None, "b")]
    changed = {r[0] for r in rows[::5]}
    text = lambda row_id: F.sha2(F.coalesce(F.col(row_id).cast("string"), F.lit("None")).cast("binary"), 256)
    df = spark.createDataFrame([(i, g, i in changed) for i, g in rows], "id long, group string, changed boolean")
    df = df.select("id", "group", F.unhex(text("id")).alias("digest"), F.unhex(F.when(F.col("changed"), F.sha2(F.lit("other").cast("binary"), 256)).otherwise(text("id"))).alias("claim"))
    key = lambda r: (str(r[0]), r[1:])
    found = [tuple(r) for r in manifest.check_rows(df, levels).collect()]
    assert sorted(found, key=key) == sorted(checked_by_hand(rows, changed), key=key)


def test_empty_table(spark):
    assert manifest.check_rows(spark.createDataFrame([], "id long, group string, digest binary, claim binary")).collect() == []


def test_leaf_digest(spark):
    df = spark.createDataFrame([(12, None, "é:"), (None, "", None)], "a long, b string, c string")
    assert [r[0].hex() for r in df.select(manifest.leaf_digest("a", "b", "c")).collect()] == [digest("2:12-3:é:"), digest("-0:-")]
