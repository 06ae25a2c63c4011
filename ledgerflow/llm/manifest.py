"""Merkle manifest of a dataset: one digest for all rows, and proofs that a row belongs to it.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree. Every
``FANOUT`` consecutive nodes are hashed into their parent. Builders are aligned: each takes
``FANOUT ** LEVELS`` (4096) consecutive nodes, so its subtree is complete but for the end of the tree, and it
appends nodes to its log in the order in which they are completed (postorder). Where a node lies in the
log follows from the sizes of the subtrees before it, so the siblings that prove a leaf are read by
position. The roots of the builders are the nodes of the next tier, until a tree has one root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.numbering import number_rows
from ledgerflow.session import run_folder

FANOUT = 8
#: Levels that one builder hashes; it holds FANOUT ** LEVELS nodes.
LEVELS = 4
#: Bytes of a digest in a log.
WIDTH = 32

PATH = "array<struct<before: string, after: string>>"
NODE_PATHS = f"tree string, index long, path {PATH}"


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields: ``-`` for null, otherwise the UTF-8 length, ``:`` and the value."""
    texts = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def parent(digests: str) -> str:
    """The digest of consecutive hex digests."""
    return sha256(digests.encode()).hexdigest()


def height(n: int) -> int:
    """Levels above the leaves of a tree of ``n`` leaves."""
    levels = 0
    while FANOUT**levels < n:
        levels += 1
    return levels


def log_position(level: int, index: int, n: int, top: int) -> int:
    """Where node ``index`` of ``level`` lies in the log of a tree of ``n`` leaves and ``top`` levels.

    Counted are the nodes completed before it: up to its level, all that start before its subtree ends;
    above, those whose subtrees end before it starts.
    """
    end = min((index + 1) * FANOUT**level, n)
    inside = sum(-(-end // FANOUT**j) for j in range(level + 1))
    return inside + sum(index // FANOUT**j for j in range(1, top - level + 1)) - 1


def append_log(leaves: list[bytes], top: int) -> bytes:
    """All nodes over ``leaves`` up to level ``top``, each appended when it is complete."""
    log: list[bytes] = []
    open_runs: list[list[str]] = [[] for _ in range(top + 1)]

    def add(level: int, digest: bytes) -> None:
        log.append(digest)
        open_runs[level].append(digest.hex())
        if len(open_runs[level]) == FANOUT and level < top:
            close(level)

    def close(level: int) -> None:
        run = "".join(open_runs[level])
        open_runs[level].clear()
        add(level + 1, bytes.fromhex(parent(run)))

    for leaf in leaves:
        add(0, leaf)
    for level in range(top):
        if open_runs[level]:
            close(level)
    return b"".join(log)


def siblings(log: str, index: int, n: int, top: int) -> list[tuple[str, str]]:
    """For each level from the leaf up: the digests before and after the node in its run."""
    width = 2 * WIDTH
    path = []
    for level in range(top):
        first = index // FANOUT * FANOUT
        last = min(first + FANOUT, -(-n // FANOUT**level))
        run = [log[p * width : (p + 1) * width] for p in (log_position(level, i, n, top) for i in range(first, last))]
        path.append(("".join(run[: index - first]), "".join(run[index - first + 1 :])))
        index //= FANOUT
    return path


def builder(levels: int) -> Callable[[pa.Table], pa.Table]:
    """One builder: the log over its nodes. A builder that has its whole tree stops at the root."""
    span = FANOUT**levels

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        n_tree, n = rows["n"][0].as_py(), rows.num_rows
        top = levels if n_tree > span else height(n)
        log = append_log(rows["digest"].to_pylist(), top)
        return pa.table({
            "tree": rows["tree"][:1], "index": pa.array([rows["index"][0].as_py() // span], pa.int64()),
            "n": pa.array([-(-n_tree // span)], pa.int64()), "digest": pa.array([log[-WIDTH:]], pa.binary()),
            "held": pa.array([n], pa.int64()), "top": pa.array([top], pa.int64()), "log": pa.array([log], pa.binary()),
        })

    return build


LOG_SCHEMA = "tree string, index long, n long, digest binary, held long, top long, log binary"


@dataclass
class Trees:
    """Logs of some trees, one table per tier, lowest first; every row is one builder's log."""

    tiers: list[DataFrame]
    levels: int

    def roots(self) -> DataFrame:
        """``tree`` and ``digest`` of every tree."""
        tops = [t.where("n = 1").select("tree", "digest") for t in self.tiers]
        found = tops[0]
        for more in tops[1:]:
            found = found.unionByName(more)
        return found

    def builder_paths(self, above: DataFrame) -> DataFrame:
        """The lowest tier's logs with ``path``: siblings from the builder's root up.

        ``above`` has one row per tree, whose ``path`` goes on from the tree's root.
        """
        paths = None
        for tier in reversed(self.tiers):
            found = tier.where("n = 1").join(above, "tree")
            if paths is not None:
                found = found.unionByName(tier.where("n > 1").join(paths, ["tree", "index"]))
            if tier is self.tiers[0]:
                return found
            paths = found.mapInArrow(node_paths(self.levels), NODE_PATHS)
        raise ValueError("no tiers")


def node_paths(levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The path of each node that a builder holds: within its log, then the builder's own."""
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                log, n, first = row["log"].hex(), row["held"], row["index"] * FANOUT**levels
                found = [[{"before": b, "after": a} for b, a in siblings(log, i, n, row["top"])] + row["path"] for i in range(n)]
                path = pa.array(found, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
                yield pa.RecordBatch.from_pydict({"tree": [row["tree"]] * n, "index": pa.array(range(first, first + n), pa.int64()), "path": path})

    return paths


def build_trees(nodes: DataFrame, folder: str, levels: int) -> Trees:
    """Hash trees over ``nodes`` (``tree``, ``index`` from 0, ``n`` nodes in the tree, ``digest``).

    Each tier's logs are written under ``folder``. A tree of one leaf has that leaf as its root.
    """
    tiers = []
    while not tiers or not nodes.isEmpty():
        written = f"{folder}/tier-{len(tiers)}"
        block = F.floor(F.col("index") / FANOUT**levels).alias("block")
        nodes.select("tree", "index", "n", "digest").groupBy("tree", block).applyInArrow(builder(levels), LOG_SCHEMA).write.parquet(written)
        tiers.append(nodes.sparkSession.read.parquet(written))
        nodes = tiers[-1].where("n > 1")
    return Trees(tiers, levels)


def prover(levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Proof and check of the leaves that one builder holds."""
    def prove(leaves: pa.Table, log_row: pa.Table) -> pa.Table:
        (known,) = log_row.to_pylist()
        log, n = known["log"].hex(), leaves.num_rows
        above = [(p["before"], p["after"]) for p in known["path"]]
        proofs, folded = [], []
        for index, claim in zip(leaves["index"].to_pylist(), leaves["claim"].to_pylist()):
            path = siblings(log, index % FANOUT**levels, known["held"], known["top"]) + above
            digest = claim.hex()
            for before, after in path:
                digest = parent(before + digest + after)
            proofs.append(parent("".join(before + after for before, after in path)))
            folded.append(digest)
        return pa.table({
            "id": leaves["id"], "leaf": pa.array([d.hex() for d in leaves["digest"].to_pylist()], pa.string()),
            "subroot": pa.array([known["subroot"]] * n, pa.string()), "root": pa.array([known["root"]] * n, pa.string()),
            "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
            "verified": pa.array([f == known["root"] for f in folded], pa.bool_()),
        })

    return prove


def check_rows(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest over ``rows`` and check a claimed copy of every row against it.

    ``rows`` has ``id`` (long), ``group`` (string), ``digest`` (of the row, binary) and ``claim`` (digest of
    the copy). Leaves ascend by ``id`` in their group, nulls first, and groups by their UTF-8 bytes, null
    first. Returned are ``id``, the digests ``leaf``, ``subroot`` of the group and ``root`` of all as hex
    text, ``proof_sha256`` (digest of all siblings on the way up), ``folded_root`` (what the claim and the
    siblings hash to) and ``verified``, whether that is the root. Repeated rows are leaves of their own,
    side by side. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "manifest")
    keyed = rows.select("id", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("tree"), "digest", "claim")
    keyed.write.parquet(f"{folder}/leaves")
    leaves = number_rows(spark.read.parquet(f"{folder}/leaves"), ["tree"], ["id", "digest"])
    leaves = leaves.withColumnsRenamed({"row_no": "index", "n_rows": "n"})
    groups = build_trees(leaves, f"{folder}/groups", levels)
    subroots = number_rows(groups.roots(), [], ["tree"])
    top = build_trees(
        subroots.select(F.lit("").alias("tree"), F.col("row_no").alias("index"), F.col("n_rows").alias("n"), "digest"), f"{folder}/top", levels
    )
    root = top.roots().select("tree", F.lower(F.hex("digest")).alias("root"))
    tops = top.builder_paths(root.select("tree", F.array().cast(PATH).alias("path")))
    group_paths = tops.mapInArrow(node_paths(levels), NODE_PATHS).join(root, "tree").select(F.col("index").alias("row_no"), "path", "root")
    above = subroots.join(group_paths, "row_no").select("tree", "path", "root", F.lower(F.hex("digest")).alias("subroot"))
    builders = groups.builder_paths(above.select("tree", "path")).join(above.drop("path"), "tree")
    builders = builders.select("tree", "index", "held", "top", "log", "path", "subroot", "root")
    held = leaves.select("id", "tree", "index", "digest", "claim").groupBy("tree", F.floor(F.col("index") / FANOUT**levels).alias("block"))
    return held.cogroup(builders.groupBy("tree", F.col("index").alias("block"))).applyInArrow(
        prover(levels), "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents, grouped by language, checked against a copy with some changed texts.

    In the copy, documents whose id has a CRC-32 divisible by 3 have the letters A-Z of their text in
    lower case; those that had any don't verify.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    own = ("doc_id", "source", "lang", "n_chars")
    digest = leaf_digest(*own, "text")
    claim = F.when(changed, leaf_digest(*own, lower)).otherwise(digest)
    rows = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("group"), digest.alias("digest"), claim.alias("claim"))
    return check_rows(rows).withColumnRenamed("id", "doc_id")
